"""Entry point for ``python -m kinrec`` and ``spark-submit``."""

from kinrec.cli import main

if __name__ == "__main__":
    main()

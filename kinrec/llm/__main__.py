"""Entry point for ``python -m kinrec.llm``."""

from kinrec.llm.cli import main

if __name__ == "__main__":
    main()

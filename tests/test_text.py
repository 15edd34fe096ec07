import pytest
from pyspark.errors import PySparkException

from kinrec import (
    ITEMS,
    ModelParams,
    RecommendParams,
    read_neighbors,
    read_ratings_text,
    write_neighbors,
)
from kinrec.jobs import text as jobs
from kinrec.jobs.intake import QUARANTINE
from kinrec.sources import text
from kinrec.sources.export import list_previous_exports
from tests import brute_force
from tests.support import assert_rows_equal, generate_ratings, collect_rows

# Synthetic input lines, many of them deliberately malformed.
VALID_LINES = {
    "1 2 3": (1, 2, 3.0),
    "1 2 3.5 999 more": (1, 2, 3.5),
    "+1 -002 1e2 ": (1, -2, 100.0),
    "1 2 .5": (1, 2, 0.5),
    "1 2 -5.E-1": (1, 2, -0.5),
    "-9223372036854775808 00000000000000000000007 3.4e38": (-(2**63), 7, 3.4e38),
}
MALFORMED_LINES = {
    "": "too_few_fields",
    "1 2": "too_few_fields",
    "1\t2\t3": "too_few_fields",
    "1 2 3": "too_few_fields",
    " 1 2 3": "bad_user_id",
    "1.5 2 3": "bad_user_id",
    "user item score": "bad_user_id",
    "9223372036854775808 2 3": "bad_user_id",
    "١ 2 3": "bad_user_id",
    "1  2 3": "bad_item_id",
    "1 2\t 3": "bad_item_id",
    "1 2 ": "bad_score",
    "1 2 NaN": "bad_score",
    "1 2 3,5": "bad_score",
    "1 2 3d": "bad_score",
    "1 2 .": "bad_score",
    "1 2 3.5e38": "bad_score",
    "1 2 3\n": "bad_score",
}


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


def test_ingest_audits_every_line_and_is_idempotent(spark, store):
    lines = spark.createDataFrame(
        list(enumerate([*VALID_LINES, *MALFORMED_LINES])),
        "line_id long, raw_line string",
    )
    jobs.ingest_lines(lines, store)
    jobs.ingest_lines(lines, store)
    expected = [("ok", *values) for values in VALID_LINES.values()] + [
        (s, None, None, None) for s in MALFORMED_LINES.values()
    ]
    audit_df = jobs.build_ingest_audit(store).select(
        "line_id", "status", "user_id", "item_id", "score"
    )
    assert_rows_equal(audit_df, enumerate(expected))
    assert (
        dict(collect_rows(store.read(QUARANTINE).select("raw_line", "status")))
        == MALFORMED_LINES
    )


def test_strict_reader_fails_on_malformed_line_despite_column_pruning(spark, inbox):
    (inbox / "good.txt").write_text("1 2 3\r\n4 5 6")
    assert_rows_equal(
        read_ratings_text(spark, inbox / "good.txt"), [(1, 2, 3.0), (4, 5, 6.0)]
    )
    (inbox / "bad.txt").write_text("7 8 9\n1 2 three")
    assert_rows_equal(
        read_ratings_text(spark, inbox, skip_bad_files=True), [(1, 2, 3.0), (4, 5, 6.0)]
    )
    with pytest.raises(PySparkException, match="bad_score in bad.txt: '1 2 three'"):
        read_ratings_text(spark, inbox).select("user_id").count()


def test_file_loads_are_atomic_and_idempotent(spark, inbox, store):
    (inbox / "a+b 100% é.txt").write_text("1 1 1\n1 1 1\n")
    (inbox / "gap.txt").write_text("2 1 1\n\n2 2 1\n")
    (inbox / "parts").mkdir()
    for part in ("part-0", "part-1"):
        (inbox / "parts" / part).write_text("3 1 1\n")
    jobs.load_clean_files(text.read_lines(spark, inbox), store)
    report = store.read(jobs.FILES)
    assert_rows_equal(
        report.select(
            "file_name",
            "n_lines",
            "n_bad_lines",
            "accepted",
            "n_loaded",
            "offending.status",
        ),
        [
            ("a+b 100% é.txt", 2, 0, True, 2, None),
            ("gap.txt", 3, 1, False, 0, "too_few_fields"),
            ("parts", 2, 0, True, 2, None),
        ],
    )
    (inbox / "gap.txt").write_text("2 1 1\n2 2 1\n")
    jobs.load_clean_files(text.read_lines(spark, inbox), store)
    assert_rows_equal(
        store.read(jobs.RATINGS).groupBy("user_id").count(), [(1, 2), (2, 2), (3, 2)]
    )
    assert_rows_equal(store.read(jobs.FILES).select("accepted"), [(True,)] * 3)


def test_model_export_matches_documented_format(spark, tmp_path):
    model = spark.createDataFrame(
        [(1, 3, 2, 0.2, 1e-4), (1, -2, 1, 0.8, 1.0), (-2, 1, 1, 0.0, None)],
        "id long, neighbor_id long, rank int, similarity double, weight double",
    )
    write_neighbors(model, tmp_path / "text")
    assert_rows_equal(
        spark.read.text(str(tmp_path / "text")),
        [("1\t[(-2,1.0), (3,1.0E-4)]",), ("-2\t[(1,NaN)]",)],
    )
    assert_rows_equal(
        read_neighbors(spark, tmp_path / "text"), collect_rows(model.drop("similarity"))
    )
    write_neighbors(model, tmp_path / "lists", "parquet")
    neighbor_lists = spark.read.parquet(str(tmp_path / "lists"))
    assert_rows_equal(
        neighbor_lists.select("id", "neighbors.neighbor_id"), [(1, [-2, 3]), (-2, [1])]
    )


def test_republish_replaces_export_retains_previous_and_rejects_non_export_dirs(
    spark, inbox, store, tmp_path
):
    rows = generate_ratings(2)
    paths = {"model_path": tmp_path / "model", "lists_path": tmp_path / "lists"}
    (inbox / "ratings.txt").write_text(
        "\n".join(["oops", *(f"{u} {i} {s}" for u, i, s in rows)])
    )
    lines = text.read_lines(spark, inbox)
    rec_params = RecommendParams(top_n=3)
    old_params = ModelParams(top_k=5, min_similarity=0.1)
    new_params = ModelParams(top_k=2)
    for params in (old_params, new_params):
        jobs.publish_text_recommendations(lines, store, params, rec_params, **paths)

    def build_expected_model(params):
        return [
            (*ids_and_rank, weight)
            for *ids_and_rank, _, weight in brute_force.model(rows, ITEMS, params)
        ]

    assert_rows_equal(
        text.read_recommendations(spark, paths["lists_path"]),
        brute_force.recommendations(rows, new_params, rec_params),
    )
    assert_rows_equal(
        read_neighbors(spark, paths["model_path"]), build_expected_model(new_params)
    )
    (previous_export,) = list_previous_exports(spark, paths["model_path"])
    assert_rows_equal(
        read_neighbors(spark, previous_export), build_expected_model(old_params)
    )
    with pytest.raises(FileExistsError, match="not an export"):
        jobs.publish_text_recommendations(lines, store, lists_path=inbox)
    assert [file.name for file in inbox.iterdir()] == ["ratings.txt"]

"""End-to-end CLI tests, from text files to served recommendations, on datasets small enough to verify by hand."""

from math import log10, sqrt
from unittest.mock import MagicMock

import pytest

from aislewise import cli
from aislewise.sources import collections as c
from aislewise.sources.store import Store
from tests.support import to_sorted_tuples

PRODUCTS_CSV = "".join(
    f"{product}^Tea^1^V^tea.png^drinks^green|no{product}\n" for product in (10, 20, 30)
)
# Product 10 has three ratings, 20 has two, and 30 and the discontinued 40 have one each.
RATINGS_CSV = "1,10,5,1\n1,20,4,2\n1,30,3,3\n1,40,3,4\n2,10,5,1\n2,20,2,2\n3,10,4,1\nnot a rating\n"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def file(tmp_path):
    def write_file(name, text):
        (tmp_path / name).write_text(text)
        return tmp_path / name

    return write_file


@pytest.fixture
def shop(run, tmp_path):
    """Return a function that runs a CLI command against the ``store`` fixture's directory."""
    return lambda *args: run(*args, "--store", tmp_path / "store")


@pytest.fixture
def files(file):
    return (
        "--products",
        file("products.csv", PRODUCTS_CSV),
        "--ratings",
        file("ratings.csv", RATINGS_CSV),
    )


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that appends a message to the stream's input directory and returns CLI options to read it."""

    def send_message(message_id, payload):
        message = spark.sql(
            f"SELECT {message_id}L AS message_id, now() AS arrived_at, '{payload}' AS payload"
        )
        message.write.mode("append").parquet(str(tmp_path / "inbox"))
        return "--folder", tmp_path / "inbox", "--catch-up"

    return send_message


def read_online_recs(store: Store) -> dict:
    return {
        row.user_id: [tuple(entry) for entry in row.recs]
        for row in store.read(c.ONLINE_LISTS).collect()
    }


def parse_printed_rows(output):
    return [
        line.strip("|").split("|")
        for line in output.replace(" ", "").splitlines()
        if line.startswith("|")
    ][1:]


def test_end_to_end_from_text_files_to_online_recs(shop, store, files, send):
    shop("refresh", *files)
    shop("backfill", "--similarities", "item_recs")
    score_from_product_10 = pytest.approx(5 / sqrt(3))
    assert read_online_recs(store) == {
        2: [(30, score_from_product_10), (40, score_from_product_10)]
    }

    shop("online", *send(1, "3,20,5,9"), "--similarities", "item_recs")
    shop("clean-lists")
    assert read_online_recs(store) == {
        2: [(30, score_from_product_10)],
        3: [(30, pytest.approx(4 / sqrt(3)))],
    }
    assert parse_printed_rows(shop("history", 3)) == [
        ["3", "10", "4.0", "1"],
        ["3", "20", "5.0", "9"],
    ]

    shop("online", *send(2, "3,10,5,10"))
    lineage = to_sorted_tuples(
        store.read(c.ONLINE_LISTS), "user_id", "message_id", "model"
    )
    assert lineage == [(2, None, "item_recs"), (3, 2, "product_recs")]

    shop("stream", "popularity", *send(3, "junk"))
    all_time_df = store.read(c.POPULARITY_FIGURES).filter("yearmonth = 'all'")
    assert to_sorted_tuples(all_time_df, "product_id", "rating_count") == [
        (10, 4),
        (20, 3),
        (30, 1),
        (40, 1),
    ]


def test_go_live_rerun_resumes_at_streaming_step(
    spark, shop, store, files, send, tmp_path
):
    vectors = [(10, [1.0, 0.0]), (20, [3.0, 4.0]), (30, [4.0, 3.0]), (40, [1.0, 0.0])]
    spark.createDataFrame(
        vectors, "product_id bigint, features array<double>"
    ).write.parquet(str(tmp_path / "model"))
    for message_id in (1, 2):
        shop(
            "go-live",
            *files,
            "--model",
            tmp_path / "model",
            *send(message_id, "3,10,4,9"),
        )
    recs_after_two_ratings = [
        (30, pytest.approx(0.8 * 4 + log10(2))),
        (20, pytest.approx(0.6 * 4 + log10(2))),
    ]
    assert read_online_recs(store) == {
        2: [(30, pytest.approx(0.8 * 5))],
        3: recs_after_two_ratings,
    }
    assert store.read(c.RATINGS).count() == 9


def test_similarity_at_threshold_is_excluded_despite_float_error(
    shop, store, file, send
):
    # Both products have ten raters and share three, so their similarity is 3 / 10.
    ratings = "".join(f"{user},10,5,1\n{user + 7},20,5,1\n" for user in range(10))
    shop(
        "load",
        "--products",
        file("products.csv", PRODUCTS_CSV),
        "--ratings",
        file("ratings.csv", ratings),
    )
    shop("item-similarity")
    perturbed_recs_expr = "transform(recs, entry -> (entry.product_id AS product_id, entry.score + 2e-16 AS score)) AS recs"
    store.write(
        c.ITEM_RECS,
        store.read(c.ITEM_RECS).selectExpr(
            "product_id", "first_pos", perturbed_recs_expr
        ),
    )
    assert store.read(c.ITEM_RECS).first().recs[0].score > 0.3
    shop("online", *send(1, "0,10,5,2"))
    assert read_online_recs(store) == {}


def test_refit_keeps_hyperparameters_and_never_writes_empty_model(shop, store, files):
    shop("load", *files)
    shop("fit", "--rank", 3, "--reg", 0.5)
    shop("refit")
    with pytest.raises(ValueError, match="no usable product vector of rank 7"):
        shop("refit", "--rank", 7)
    assert (
        to_sorted_tuples(
            store.read(c.PRODUCT_FACTORS).selectExpr("size(features)", "reg")
        )
        == [(3, 0.5)] * 4
    )
    shop("publish")
    shop("backfill")
    assert to_sorted_tuples(store.read(c.ONLINE_LISTS), "user_id", "model") == [
        (2, "model")
    ]


@pytest.mark.parametrize(
    "command",
    ["backfill", "clean-lists", "refit", "publish", "popularity", "content-similarity"],
)
def test_command_fails_on_missing_input(shop, command):
    with pytest.raises(LookupError, match="the store has no"):
        shop(command)


def test_rankings_are_shown_in_descending_order(shop, file, files, tmp_path):
    assert parse_printed_rows(shop("load", *files))[1] == [
        "ratings",
        "8",
        "7",
        "1",
        "4",
    ]
    ratings = "1,10,1,0\n1,20,2,0\n2,20,2,0\n1,30,5,2700000\n"
    shop("load", *files[:3], file("ratings.csv", ratings))
    shop("popularity")
    assert [row[0] for row in parse_printed_rows(shop("show", "hot"))] == [
        "20",
        "10",
        "30",
    ]
    assert [row[0] for row in parse_printed_rows(shop("show", "high_score"))] == [
        "30",
        "20",
        "10",
    ]
    assert [row[1] for row in parse_printed_rows(shop("show", "recent_hot"))] == [
        "30",
        "20",
        "10",
    ]
    assert shop("expired", "ratings") == f"{tmp_path}/store/ratings/version=1\n"


def test_incremental_batches_are_merged_into_store(
    spark, shop, store, file, files, tmp_path
):
    shop("load", *files)
    shop(
        "merge-catalogue",
        file("new_products.csv", "10^Zest^1^V^a^b^c\n10^Assam^1^V^a^b^c\n"),
    )
    assert to_sorted_tuples(store.read(c.PRODUCTS), "product_name", "action") == [
        ("Assam", "replaced"),
        *[("Tea", "kept")] * 2,
    ]

    shop("merge-ratings", file("new_ratings.csv", "3,10,1,5\n3,30,2,5\n"))
    assert to_sorted_tuples(
        store.read(c.LATEST_RATINGS).filter("user_id = 3"), "product_id", "score"
    ) == [(10, 1.0), (30, 2.0)]
    shop("count-pairs")
    shop("add-counts", tmp_path / "new_ratings.csv")
    assert to_sorted_tuples(
        store.read(c.PAIR_COUNTS).filter("product_id = 10 AND similar_id = 30")
    ) == [(10, 30, 3)]

    spark.createDataFrame(
        [(1, 3, [(20, 1.5)])], c.USER_LIST_UPDATES.schema
    ).write.parquet(str(tmp_path / "updates"))
    shop("update-lists", tmp_path / "updates")
    assert read_online_recs(store) == {3: [(20, 1.5)]}


def test_consumer_options_are_passed_to_kafka_source(spark, shop, monkeypatch):
    reader = MagicMock()
    monkeypatch.setattr(type(spark), "readStream", reader)
    reader.format("kafka").options().load.side_effect = ConnectionError
    consumer_args = (
        "--group-id",
        "shop",
        "--starting-offsets",
        "earliest",
        "--option",
        "maxOffsetsPerTrigger=9",
    )
    with pytest.raises(ConnectionError):
        shop("stream", "append", "--kafka", "broker:9092", "ratings", *consumer_args)
    assert reader.format("kafka").options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ratings",
        "kafka.group.id": "shop",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }


def test_plan_command_applies_known_parameters_and_rejects_unknown(
    spark, run, odd_shop, tmp_path
):
    run(
        "plan",
        "trailing_hot_products",
        "--data",
        odd_shop,
        "--set",
        "as_of=1720000000",
        "--output",
        tmp_path / "hot",
    )
    window_ends = spark.read.parquet(str(tmp_path / "hot")).selectExpr(
        "window_start + 86400 * window_days"
    )
    assert to_sorted_tuples(window_ends.distinct()) == [(1_720_000_000,)]
    with pytest.raises(SystemExit):
        run("plan", "trailing_hot_products", "--data", odd_shop, "--set", "rank=3")

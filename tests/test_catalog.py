"""Tests for syncing the catalog with the vendor feed."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from nightkeep.operators import catalog, recoding
from nightkeep.plans import catalog as jobs
from nightkeep.plans import catalog_sql
from nightkeep.sources.scratch import temporary_scratch
from nightkeep.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    parse_ts,
    to_multiset,
    create_df,
    build_response_body,
    records,
    build_response_rows,
    write_tables,
)

RUN_TS = parse_ts("2024-01-16 02:30")


def build_on_sale_rows(codes):
    return [{"goods_code": code, "sale_yn": "Y"} for code in codes]


def build_feed_products(codes):
    return [{"goodsCode": code} for code in codes]


@pytest.mark.parametrize(
    ("in_catalog", "in_feed", "delisted", "inserted"),
    [
        (["A", "B"], ["A", "C"], ["B"], ["C"]),
        (["A", "B"], [], ["A", "B"], []),
        (["A", "B"], ["A", "C", None], [], ["C"]),
        (["A", None], ["C"], ["A"], []),
        (["A", None], [], ["A"], []),
        ([], ["C", None], [], ["C", None]),
        (["A"], ["A", "C", "C"], [], ["C", "C"]),
        (["A", "B", "B"], ["A", "A"], ["B", "B"], []),
        (
            ["a", "B ", "é"],
            ["A", "B", "e\u0301"],
            ["a", "B ", "é"],
            ["A", "B", "e\u0301"],
        ),
    ],
)
def test_sync_follows_not_in_null_semantics(
    spark, in_catalog, in_feed, delisted, inserted
):
    goods = create_df(spark, "goods", build_on_sale_rows(in_catalog))
    products = create_df(spark, "feed_products", build_feed_products(in_feed))
    synced_df = catalog.sync_goods(goods, products, RUN_TS)
    assert to_multiset(
        synced_df.select("goods_code", "sale_yn", "mod_dt")
    ) == to_multiset(
        [(code, "N" if code in delisted else "Y", None) for code in in_catalog]
        + [(code, "N", RUN_TS) for code in inserted]
    )
    after_delisting = catalog.delist_missing_goods(goods, products)
    sequential_df = catalog.insert_new_goods(after_delisting, products, RUN_TS)
    assert to_multiset(sequential_df) == to_multiset(synced_df)


def test_inserted_row_copies_product_fields_and_is_not_on_sale(spark):
    product = {field: field for field in catalog.FEED_FIELD_MAPPING.values()}
    product |= {
        "limitDay": 30,
        "salePrice": 10,
        "discountPrice": 9,
        "discountRate": Decimal(10),
    }
    products = create_df(spark, "feed_products", [product])
    (row,) = catalog.insert_new_goods(
        create_df(spark, "goods", []), products, RUN_TS
    ).collect()
    assert row[:7] == ("goodsName", "goodsCode", "goodsImgS", "goodsImgB", 30, 10, 9)
    assert row[7:11] == ("content", "brandName", "brandIconImg", Decimal(10))
    assert row[11:] == ("N", "N", RUN_TS, RUN_TS, None, 0, 0, 0)


@pytest.mark.parametrize(
    "job",
    [
        jobs.delist_missing_goods,
        jobs.insert_new_goods,
        jobs.sync_catalog,
        jobs.upsert_catalog,
        jobs.replay_catalog,
    ],
)
def test_job_is_idempotent(spark, messy_dir, output_dir, job):
    first_result = job(spark, messy_dir, output_dir)
    assert to_multiset(job(spark, messy_dir, output_dir)) == to_multiset(first_result)
    second_version, first_version = Warehouse(spark, messy_dir, output_dir).history(
        "goods"
    )
    assert first_version.notes["rows_changed"] > 0
    assert second_version.notes["rows_changed"] == 0


@pytest.mark.parametrize(
    ("bodies", "staged", "propagated"),
    [
        (
            [build_response_body(*build_feed_products("AC")), "<html>"],
            "AC",
            {"A": "Y", "B": "N", "C": "N"},
        ),
        ([build_response_body()], "", {"A": "N", "B": "N"}),
        ([], "", {"A": "N", "B": "N"}),
    ],
)
def test_bad_feed_is_skipped_or_propagated(spark, tmp_path, bodies, staged, propagated):
    data_dir = write_tables(
        tmp_path,
        goods=build_on_sale_rows("AB"),
        feed_products=build_feed_products("Z"),
        feed_responses=build_response_rows({"2024-01-16": bodies}),
    )
    expected_by_policy = {
        "skip": ("Z", {"A": "Y", "B": "Y"}),
        "propagate": (staged, propagated),
    }
    for policy, (codes, flags) in expected_by_policy.items():
        goods = jobs.sync_catalog(
            spark, data_dir, str(tmp_path / policy), on_bad_feed=policy
        )
        staging = Warehouse(spark, data_dir, str(tmp_path / policy)).read(
            "feed_products"
        )
        assert to_multiset(goods.select("goods_code", "sale_yn")) == to_multiset(
            flags.items()
        )
        assert to_multiset(staging.select("goodsCode")) == to_multiset(codes)


def test_unknown_policy_is_rejected(spark, empty_dir):
    with pytest.raises(ValueError, match="on_bad_feed"):
        jobs.sync_catalog(spark, empty_dir, on_bad_feed="ignore")


@pytest.mark.parametrize(
    ("in_catalog", "first_run"),
    [
        (["A", "B", "E"], ["A", "C", None]),
        (["A", None], ["C"]),
        ([], ["C", None]),
        ([], ["C"]),
    ],
)
def test_replay_matches_sequential_nightly_syncs(
    spark, tmp_path, output_dir, in_catalog, first_run
):
    runs = {
        "2024-01-13": [build_response_body(*build_feed_products("ABDDE"))],
        "2024-01-10": [build_response_body(*build_feed_products(first_run))],
        "2024-01-11": [build_response_body(*build_feed_products("X")), "<html>"],
        "2024-01-12": [build_response_body(*build_feed_products("ACDE"))],
    }
    data_dir = write_tables(
        tmp_path,
        goods=build_on_sale_rows(in_catalog),
        feed_responses=build_response_rows(runs),
    )
    for run_id in sorted(runs):
        nightly_df = jobs.sync_catalog(
            spark,
            data_dir,
            str(tmp_path / "nightly"),
            run_id=run_id,
            run_ts=parse_ts(f"{run_id} 02:30"),
        )
    replayed_df = jobs.replay_catalog(spark, data_dir, output_dir)
    assert to_multiset(replayed_df) == to_multiset(nightly_df)
    assert_matches_sql(replayed_df, data_dir, catalog_sql.GOODS_AFTER_REPLAY)
    preview_df = jobs.preview_catalog_sync(spark, data_dir)
    assert_matches_sql(preview_df, data_dir, catalog_sql.SYNC_PREVIEW)
    replay_log_df = Warehouse(spark, data_dir, output_dir).read(jobs.REPLAYED_RUNS)
    assert to_multiset(replay_log_df.select("run_id", "applied")) == to_multiset(
        (r, r != "2024-01-11") for r in runs
    )


@pytest.mark.parametrize(
    ("in_feed", "expected"),
    [
        ([None], [("A", "Y"), (None, "Y")]),
        (["C", "C", None], [("A", "N"), (None, "Y"), ("C", "N")]),
    ],
)
def test_null_codes_do_not_block_upsert(spark, in_feed, expected):
    goods = create_df(spark, "goods", build_on_sale_rows(["A", None]))
    merged_df = catalog.upsert_goods(
        goods, create_df(spark, "feed_products", build_feed_products(in_feed)), RUN_TS
    )
    assert to_multiset(merged_df.select("goods_code", "sale_yn")) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("threshold", "crowding"),
    [
        (Fraction(3, 5), 1000),
        (Fraction(3, 5), 0),
        (Fraction(1, 3), 1),
        (Fraction(1), 0),
    ],
)
def test_match_recoded_agrees_with_brute_force_jaccard(
    spark, monkeypatch, threshold, crowding
):
    monkeypatch.setattr(recoding, "CROWDING", crowding)
    rng = random.Random(2)

    def generate_goods(code_prefix):
        names = (
            "".join(rng.choices("aAb 🍵", k=rng.randint(1, 12))) for _ in range(300)
        )
        return [
            (f"{code_prefix}{n // 2}", rng.choice("XY"), name)
            for n, name in enumerate(names)
        ]

    def get_trigrams(name):
        normalized = name.replace(" ", "").lower()
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    old_goods = generate_goods("old")
    new_goods = generate_goods("new")
    expected = {}
    for old_code, old_brand, old_name in old_goods:
        for new_code, new_brand, new_name in new_goods:
            intersection = get_trigrams(old_name) & get_trigrams(new_name)
            union = get_trigrams(old_name) | get_trigrams(new_name)
            if (
                old_brand == new_brand
                and intersection
                and len(intersection) >= threshold * len(union)
            ):
                max_similarity = max(
                    expected.get((old_code, new_code), 0),
                    len(intersection) / len(union),
                )
                expected[old_code, new_code] = max_similarity
    unmatched = recoding.get_unmatched_names(
        create_df(
            spark, "goods", records("goods_code brand_name goods_name", *old_goods)
        ),
        create_df(
            spark, "feed_products", records("goodsCode brandName goodsName", *new_goods)
        ),
    )
    assert expected
    with temporary_scratch(spark, "recoding") as scratch:
        actual = to_multiset(recoding.match_recoded(unmatched, threshold, scratch))
    assert actual == to_multiset(
        (*codes, similarity) for codes, similarity in expected.items()
    )

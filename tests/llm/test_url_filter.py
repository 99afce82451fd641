from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import array, concat, lit

from caretally.llm import queries, reference_sql
from caretally.llm.bloom import build_cascade
from caretally.llm.url_filter import RULE_SCHEMA, apply_url_rules
from caretally.operators.rows import create_small_df
from tests.llm.support import physical_plan, run_corpus_sql, table, write_corpus
from tests.support import diff_results, rows_of, get_sample_folder


def test_multilevel_bloom_cascade_is_compact_and_exact_on_its_universe(spark):
    universe_df = spark.range(60_000, numPartitions=2).select(
        "id", concat(lit("key-"), "id").alias("key")
    )
    cascade = build_cascade(universe_df.filter("id % 30 = 0"), universe_df)
    assert len(cascade.levels) >= 3 and cascade.size_in_bytes < 2 * 2_000
    assert rows_of(universe_df.filter(cascade.contains(array("key"))[0]), "id") == [
        (n,) for n in range(0, 60_000, 30)
    ]
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(universe_df, universe_df, max_bytes=100)


def test_apply_url_rules_handles_ties_and_malformed_rules(spark):
    rules = [
        *[("a.b", "/", "allow"), ("b", "/xy", "block"), ("B", None, "allow")],
        *[("c", "/", "allow"), ("c", "/", "block"), ("c", "/", "block")],
        *[(None, "/", "allow"), ("d", "/", None), ("d", "d/", "allow")],
    ]
    urls = ["x://a.b/xy", "x://z.b/xyz", "x://b", "x://c/", "x://dd/", "x://d/", None]
    pages_df = table(spark, "pages", enumerate(urls))
    result_df = apply_url_rules(
        pages_df, create_small_df(spark, rules, RULE_SCHEMA), default="block"
    )
    assert [row[1:] for row in rows_of(result_df, "page_id", "rule", "verdict")] == [
        *[("a.b/", "allow"), ("b/xy", "block"), ("b", "allow"), ("c/", "block")],
        *[(None, "block")] * 3,
    ]
    assert "Join" not in physical_plan(result_df) and "Exchange" not in physical_plan(
        result_df
    )
    assert (
        rows_of(
            apply_url_rules(pages_df, create_small_df(spark, [], RULE_SCHEMA)),
            "rule",
            "verdict",
        )
        == [(None, "allow")] * 7
    )


def test_url_query_matches_reference_sql_on_sample_and_edge_case_urls(spark, tmp_path):
    hosts = [
        "net",
        "NET",
        ".net",
        "xnet",
        "example.net",
        "a.b.Example.NET",
        "myexample.net",
        "example.com",
        "É.org",
    ]
    hosts += ["", "example.net:80", "u@example.net", "a." * 50_000 + "net"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/de/1?q=/en/",
        "/fr/\n",
        "?/en/",
        "#/",
        "/x/http://a.net/",
    ]
    paths += ["/en/" * 50_000]
    urls = [
        None,
        "",
        "example.net/en/",
        *map("".join, product(["https://", "://"], hosts, paths)),
    ]
    edge_case_folder = write_corpus(
        spark, tmp_path, pages=[*enumerate(urls), (None, urls[5]), (5, urls[5])]
    )
    for folder in (get_sample_folder("sf0.01"), edge_case_folder):
        expected = run_corpus_sql(reference_sql.URL_VERDICTS_SQL, folder)
        assert (
            diff_results(queries.url_verdicts(spark, folder).toArrow(), expected)
            is None
        )

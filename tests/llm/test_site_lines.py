"""Tests for per-site line deduplication."""

from rosterflow.llm import plans, plans_sql
from rosterflow.llm.site_lines import remove_site_boilerplate
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    with_colliding_columns,
)
from tests.support import collect_multiset


def test_plan_matches_sql_and_uses_broadcast_join(spark, test_data):
    cleaned_df = plans.texts_without_boilerplate(spark, str(test_data / "sf0.01"))
    assert "BroadcastHashJoin" in get_physical_plan(
        cleaned_df
    ) and "Python" not in get_physical_plan(cleaned_df)
    assert_matches_sql(
        cleaned_df, test_data / "sf0.01", plans_sql.TEXTS_WITHOUT_BOILERPLATE
    )


def test_applies_line_frequency_threshold_per_host(spark, as_if_large):
    def make_site_pages(host, n_pages, n_menu_pages):
        texts = [
            f"menu\n{host} {n}\nmenu" if n < n_menu_pages else f"{host} {n}"
            for n in range(n_pages)
        ]
        return [
            {"text": text, "source": f"https://{host}.example/{n}"}
            for n, text in enumerate(texts)
        ]

    inputs = (
        make_site_pages("small", 10, 4)
        + make_site_pages("large", 100, 20)
        + make_site_pages("tied", 10, 3)
        + make_site_pages("tiny", 2, 2)
    )
    inputs[0]["source"] = "http://SMALL.example:8080"
    rows = collect_sorted_by_id(
        remove_site_boilerplate(make_documents(spark, inputs), max_share=0.3)
    )
    assert [row["text"] for row in rows] == [f"small {n}" for n in range(4)] + [
        row["text"] for row in inputs[4:]
    ]
    assert [row["n_removed_lines"] for row in rows] == [2] * 4 + [0] * (len(inputs) - 4)


def test_handles_edge_case_rows(spark):
    inputs = [
        (1, " menu\r\n\nkept \n"),
        (1, " menu\r\n\nkept \n"),
        (1, "x\nmenu"),
        (None, "menu"),
        (2, None),
        (3, ""),
    ]
    docs = with_colliding_columns(
        make_documents(
            spark,
            [
                {"doc_id": doc_id, "text": text, "source": None}
                for doc_id, text in inputs
            ],
        )
    )
    cleaned_df = remove_site_boilerplate(docs)
    expected = {
        (1, "\nkept \n", 1): 2,
        (1, "x", 1): 1,
        (None, "", 1): 1,
        (2, None, 0): 1,
        (3, "", 0): 1,
    }
    assert (
        collect_multiset(cleaned_df.select("doc_id", "text", "n_removed_lines"))
        == expected
    )
    assert_colliding_columns_preserved(collect_sorted_by_id(cleaned_df))


def test_handles_documents_with_many_lines(spark):
    texts = [
        "\n".join(f"shared {n}\nown {page} {n}" for n in range(50_000))
        for page in range(3)
    ]
    for page, row in enumerate(
        collect_sorted_by_id(remove_site_boilerplate(make_documents(spark, texts)))
    ):
        assert row["text"] == "\n".join(f"own {page} {n}" for n in range(50_000))


def test_handles_empty_input(spark):
    assert remove_site_boilerplate(make_documents(spark, [])).collect() == []

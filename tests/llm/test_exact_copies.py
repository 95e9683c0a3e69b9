"""Test exact deduplication."""

from rosterflow.llm import exact_copies, plans, plans_sql
from rosterflow.llm.exact_copies import find_exact_copies, remove_exact_duplicates
from rosterflow.scratch import materialize
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    collect_sorted_by_id,
    make_documents,
    make_text,
    with_colliding_columns,
)
from tests.support import collect_multiset


def test_plan_matches_reference_sql(spark, test_data):
    data_dir = test_data / "sf0.01"
    assert_matches_sql(
        plans.exact_copy_groups(spark, str(data_dir)),
        data_dir,
        plans_sql.EXACT_COPY_GROUPS,
    )


def test_handles_edge_case_and_long_texts_with_hot_key(spark, as_if_large):
    long_text = make_text(300_000)
    texts = [
        None,
        "",
        " ",
        "\t\r\n",
        "a b",
        "a \x0b\x0c b",
        "a\nb",
        "a b ",
        "A b",
        "a b",
    ]
    texts += [f"{long_text} x", f"{long_text} y", f"{long_text}\n\nx", *["copy"] * 100]
    rows = collect_sorted_by_id(
        find_exact_copies(with_colliding_columns(make_documents(spark, texts)))
    )
    expected = [0, 0, 2, 2, 4, 4, 4, 7, 8, 9, 10, 11, 10, *[13] * 100]
    assert [row["keep_id"] for row in rows] == expected
    assert all(row["group_size"] == expected.count(row["keep_id"]) for row in rows)
    assert [row["doc_id"] for row in rows if row["kept"]] == sorted(set(expected))
    assert_colliding_columns_preserved(rows, "kept")


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (None, "a"),
        (5, "other"),
        (None, "b"),
        (None, "b"),
        (None, "alone here"),
    ]
    docs = make_documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    expected = dict.fromkeys(
        [(5, "a"), (5, "other"), (None, "b"), (None, "alone here")], 1
    )
    assert (
        collect_multiset(remove_exact_duplicates(docs).select("doc_id", "text"))
        == expected
    )


def test_only_texts_that_share_length_and_prefix_are_hashed(spark, monkeypatch):
    hashed_ids = []

    def materialize_spy(df):
        df = materialize(df)
        hashed_ids.extend(row.doc_id for row in df.collect() if "digest" in row)
        return df

    monkeypatch.setattr(exact_copies, "materialize", materialize_spy)
    find_exact_copies(
        make_documents(spark, ["abcd", "abcx", "xbcd", "abcde"]), prefix_chars=3
    )
    assert sorted(hashed_ids) == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_copies(make_documents(spark, [])).collect() == []

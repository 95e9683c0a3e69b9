"""Test the command-line interface for the corpus plans."""

import pytest

from rosterflow.llm.__main__ import main
from rosterflow.llm.plans import PLANS
from tests.llm.corpus import collect_sorted_by_id, make_documents


def test_plan_writes_result(spark, tmp_path):
    make_documents(spark, ["a  b", "a b"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(f"exact_copy_groups --data {tmp_path} --result {tmp_path}/result".split())
    assert [
        row["kept"]
        for row in collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/result"))
    ] == [True, False]


def test_help_lists_all_plans(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {plan.__name__ for plan in PLANS} <= set(capsys.readouterr().out.split())

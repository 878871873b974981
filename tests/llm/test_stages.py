from unittest.mock import Mock

import pytest

from causebridge.errors import MissingInputError
from causebridge.llm.stages import run_stages
from tests.llm.support import collect_multiset


def keeping(condition: str) -> Mock:
    return Mock(wraps=lambda spark, docs_df, data_dir: docs_df.filter(condition))


def test_resume_reruns_only_incomplete_or_stale_stages(spark, folder_with, tmp_path):
    data_dir = folder_with([(n, "text") for n in range(10)])
    output_dir = str(tmp_path)
    even_stage = keeping("doc_id % 2 = 0")
    small_stage = keeping("doc_id < 5")
    stages = [("even", even_stage), ("small", small_stage)]
    with pytest.raises(InterruptedError):
        run_stages(
            spark,
            [stages[0], ("small", Mock(side_effect=InterruptedError))],
            data_dir,
            output_dir,
        )

    assert run_stages(spark, stages, data_dir, output_dir, resume=True) == {
        "even": 5,
        "small": 3,
    }
    assert (even_stage.call_count, small_stage.call_count) == (1, 1)
    assert collect_multiset(
        spark.read.parquet(f"{output_dir}/small"), "doc_id"
    ).keys() == {(0,), (2,), (4,)}

    run_stages(spark, stages, data_dir, output_dir)
    assert (even_stage.call_count, small_stage.call_count) == (2, 2)
    assert run_stages(spark, stages, folder_with([]), output_dir, resume=True) == {
        "even": 0,
        "small": 0,
    }


def test_missing_documents_raise_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        run_stages(spark, [], str(tmp_path), str(tmp_path / "out"))

"""Tests for running a corpus job from the command line."""

from __future__ import annotations

from pledgebook.llm.__main__ import main
from pledgebook.llm.token_files import read_token_files
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_dataframe


def test_writes_token_files_to_requested_directory(spark, tmp_path, tokenizer_dir):
    make_dataframe(spark, [(2, None), (1, "Hello world")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    path_options = {
        "data": "",
        "output": "manifest",
        "token-dir": "ids",
        "tokenizer-dir": tokenizer_dir,
    }
    main(
        [
            "tokenized_corpus",
            *(f"--{name}={tmp_path / path}" for name, path in path_options.items()),
        ]
    )
    assert_same_rows(
        read_token_files(spark, f"{tmp_path}/ids"), [(1, [15_496, 995, 0]), (2, [0])]
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    assert_same_rows(manifest_df.drop("ids_crc32"), [(1, 0, 3), (2, 3, 1)])

import pytest

import corpus_pipeline
from tests.builders import make_df, collect_rows
from tests.llm.corpus import random_text


def test_cli_writes_shards_and_rejects_existing_output_dir(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    rows = [(n, random_text(n, 20)) for n in range(80)]
    output_dir = tmp_path / "shards"
    make_df(spark, "doc_id bigint, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    corpus_pipeline.main([str(tmp_path), str(output_dir)])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path), str(output_dir)])

    assert "exists already" in capsys.readouterr().err
    assert len(list(output_dir.glob("shard=*"))) == 8
    assert collect_rows(spark.read.parquet(str(output_dir)), "doc_id", "text") == rows

import corpus_pipeline
from starloom.llm import bpe
from starloom.llm.corpus import VOCABULARY_FILE
from tests.llm.texts import SCHEMA, generate_prose
from tests.support import create_df


def test_tokenized_output_reflects_every_pipeline_stage(spark, tmp_path):
    footer = "Thank you for reading page {} of our archive."
    long_text = generate_prose(-1, 5000)
    texts = [f"{generate_prose(n)}\n{footer.format(n % 10)}" for n in range(100)]
    texts += [f"{long_text} {generate_prose(n, 3)}" for n in range(100, 130)]
    texts += [generate_prose(n).replace(" ", "### ") for n in range(130, 160)]
    data = [
        (n, text, "en", "rare" if n < 5 else "web", len(text))
        for n, text in enumerate(texts)
    ]
    create_df(spark, SCHEMA, data).write.parquet(str(tmp_path / "documents.parquet"))

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    result = bpe.decode(tokens_df, bpe.Vocabulary.read(VOCABULARY_FILE)).collect()
    expected_texts = {n: generate_prose(n) for n in range(100)} | {
        0: texts[0],
        100: texts[100],
    }
    assert all(
        row.is_lossless and row.decoded.decode() == expected_texts[row.doc_id]
        for row in result
    )
    assert len({row.doc_id for row in result}) > 40
    assert sum(row.source == "rare" for row in result) > 10

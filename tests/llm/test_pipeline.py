import random

import corpus_pipeline
from feedloom.llm.queries import packing_plan
from tests.helpers import collect_row_counts
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, random_words


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = dict(enumerate(" ".join(random_words(rng, 120)) for _ in range(70)))
    benchmark_text = " ".join(random_words(rng, 15))
    footer = "subscribe to our newsletter"
    dirty_texts = {
        0: f"{clean_texts[0]}\n{footer}",
        1: f"{clean_texts[1]}\n{footer}",
        100: " ### ".join(random_words(rng, 100)),
        101: f"{clean_texts[2]} postscript",
        102: " ".join([*random_words(rng, 50), benchmark_text]),
        103: clean_texts[3],
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs_df = make_corpus(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = make_corpus(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_df = packing_plan(
        make_corpus(spark, (clean_texts | {0: dirty_texts[0]}).items())
    )
    columns = ["doc_id", "piece", "length", "ids_crc32"]
    assert collect_row_counts(packed_df.select(columns)) == collect_row_counts(
        expected_df.select(columns)
    )

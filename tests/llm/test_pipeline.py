"""The corpus pipeline on rows that share ids or texts. All texts are made up for these tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(400)}" + "." * (k % 9 == 8) for k in range(n)) + "."


def rows(texts):
    return [(name, text, "en", "abc"[k % 3], None if text is None else len(text)) for k, (name, text) in enumerate(texts)]


def test_unrelated_texts_that_share_an_id_stay(spark):
    texts = [(1, prose(1)), (1, prose(2)), (3, prose(3)), (None, prose(4)), (None, prose(5)), (7, prose(3)), (8, "new " + prose(3)), (None, prose(4)), (9, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows(texts), COLUMNS), "").collect()
    expected = [texts[k] for k in (0, 1, 2, 3, 4, 8)]
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted(expected, key=repr)


def test_all_stages(spark, tmp_path):
    texts = [(k if k % 4 else None, prose(k % 50)) for k in range(80)] + [(500, None), (501, ""), (502, "short")]
    secret = "q7Zp2LxV9rTb4NcW8mKd"
    texts[1] = (1, f"{prose(1)} The token is {secret}.")
    spark.createDataFrame(rows(texts), COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    sizes = pieces.assign(n=pieces.token_ids.str.len() // 4).groupby("sequence_id").n.sum()
    assert all(n == 2048 or n & (n - 1) == 0 for n in sizes)
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = tokens.decode(np.concatenate([np.frombuffer(x, "<u4") for x in pieces.token_ids]).tolist())
    assert secret.lower() not in packed and "secret" in packed
    # 50 texts are left, and the mix takes half as many words again.
    assert abs(sizes.sum() / 50 / len(tokens.encode(prose(2)).ids) - 1.5) < 0.1

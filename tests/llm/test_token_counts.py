import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from vitrine.llm import token_counts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_MODEL), "rb") as f:
        return f.read()


def test_counts_equal_the_tokenizers_own(spark, model):
    rng = random.Random(4)
    alphabet = "aabcdeeehiilnoorsttu é漢\n  ,.1\U0001f600\x07"
    texts = ["", " ", "Hello world", "  two  spaces ", "the theater\n\nof war", "ünïcödé 漢字", "x" * 300]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(500)]
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size())]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, None, 0)]
    got = token_counts.counted(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), model).collect()
    assert len(got) == len(rows)
    assert [(r.text, r.n_tokens) for r in got if r.n_tokens != len(tokenizer.encode(pieces.normalize(r.text or "")))] == []
    assert token_counts.counted(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0

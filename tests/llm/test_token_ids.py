import os

import numpy as np
import pytest

pytest.importorskip("tokenizers")

from payrank.llm.tokens import Encoder


@pytest.fixture
def encoder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return Encoder(file.read())


class Counted:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_many_words_are_encoded_together(encoder):
    texts = [" ".join(f"w{k}x{j}" for j in range(100)) for k in range(50)]
    texts += ["", " ", "\n", "a\n\n  b,\tc ", "\n<|endoftext|>", "x<|endoftext|> y", "it's 中́ \u0085 é\x1c!"]
    whole = [np.array(x.ids, np.uint32).tobytes() for x in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    encoder.tokenizer = Counted(encoder.tokenizer)
    assert encoder.ids(texts) == whole
    assert encoder.tokenizer.texts < 100

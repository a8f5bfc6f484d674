"""What the network of the language model is trained on."""

import numpy as np
import pyarrow as pa

from churnlens.llm import language_model as lm


def test_every_token_is_a_target():
    seen = []

    class Recorder:
        def step(self, context, target, rng):
            seen.extend(zip(*context.tolist(), target.tolist(), strict=True))

    none = np.zeros(0, dtype=np.uint64)
    lexicon = lm.Lexicon(none, none, none, np.zeros(lm.CLASSES), np.zeros(lm.CLASSES), 0, 0)
    texts = pa.array(["one two three " * 2000, None, "four"])
    _, token, _, context, _ = lm.sequences(lexicon, texts)
    # 6,001 words and the end of each text
    assert lm.learn_texts(Recorder(), lexicon, texts, np.random.default_rng(1)) == 6001 + 3
    assert sorted(seen) == sorted(zip(*context.tolist(), token.tolist(), strict=True))

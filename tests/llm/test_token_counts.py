import random
import tempfile

import numpy as np
import pytest

from cornerman.llm.token_counts import document_lengths


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_round_trip(spark, block):
    rng, folder = random.Random(6), tempfile.mkdtemp(prefix="tokens-")
    expected = set()
    for name in ("a", "b", "c"):
        lengths = [rng.choice([0, 1, 3, 6, 7, 8, 40]) for _ in range(60)]
        tokens, at = [], 0
        for n, length in enumerate(lengths):
            tokens += [rng.randrange(9) for _ in range(length)] + [50256]
            expected.add((name, n, at, length))
            at += length + 1
        if name == "b":  # the last document is not closed, and a byte follows
            tokens = tokens + [1, 2, 3]
            expected.add((name, len(lengths), at, 3))
        with open(f"{folder}/{name}.bin", "wb") as file:
            file.write(np.array(tokens, "<u2").tobytes() + b"x" * (name == "b"))
    open(f"{folder}/empty.bin", "wb").close()
    found = document_lengths(spark, folder, 50256, block_tokens=block).collect()
    assert len(found) == len(expected)
    assert {(r.path[-5], r.document, r.first_token, r.n_tokens) for r in found} == expected

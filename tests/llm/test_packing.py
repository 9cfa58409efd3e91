import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from authlens.llm.packing import Schedule, pack

from .rows import ODD_TEXTS, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("shares", [None, [1, 1, 1], [8, 1, 1]])
def test_every_token_has_one_place(shares):
    sizes = [5000, 1, 777]
    plan = Schedule.of(sizes, shares, 128, 16)
    queue, first, count = [], [], []
    for q, size in enumerate(sizes):
        cuts = sorted({0, size, *np.random.default_rng(q).integers(0, size, 20).tolist()})
        for a, b in zip(cuts, cuts[1:]):
            queue, first, count = [*queue, q], [*first, a], [*count, b - a]
    doc, start, length, sequence, offset = plan.pieces(*map(np.array, (queue, first, count)))
    where = {(s, o + i) for s, o, n in zip(sequence, offset, length) for i in range(n)}
    assert len(where) == length.sum() == sum(sizes)
    lengths = np.bincount(sequence, length).astype(int)
    assert all(n == 128 or n & (n - 1) == 0 for n in lengths)
    if shares is None:
        # Each full sequence holds the hot queue's share, give or take a turn per queue.
        mine = np.bincount(sequence, length * (np.array(queue)[doc] == 0))[:45]
        assert abs(mine - 128 * 5000 / 5778).max() <= 3 * 16


def test_packed_documents_can_be_put_together_again(spark):
    texts = [*ODD_TEXTS, *(f"document {i} " * (i % 17) for i in range(200))]
    rows = pack(documents(spark, texts), PATH, length=256, most_queues=2).collect()
    tokenizer = Tokenizer.from_file(PATH)
    whole = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    parts, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == sum(len(p) // 4 for p in parts.get(r.doc_id, [])) and r.doc_tokens == len(whole[r.doc_id])
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        parts.setdefault(r.doc_id, []).append(r.ids)
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert {i: b"".join(p) for i, p in parts.items()} == {i: ids.tobytes() for i, ids in whole.items()}
    assert sum(n != 256 for n in filled.values()) <= 8
    assert pack(documents(spark, []), PATH).count() == 0

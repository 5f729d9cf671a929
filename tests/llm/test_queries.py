"""The columns that the jobs over the text tables derive from the operators' results."""

import os
import struct
import zlib
from collections import defaultdict

import pytest

from cognilake.llm import queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_packed_documents(spark, data_dir, folder):
    from tokenizers import Tokenizer
    base = os.path.join(data_dir, folder)
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, sizes, total = [], [], 0
    for d in queries.read(spark, base, "documents").collect():
        ids = [*model.encode(d.text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = ids[start:start + 2048]
            expected.append((d.doc_id, piece, start, len(own), zlib.crc32(struct.pack(f"<{len(own)}I", *own))))
    rows = queries.packed_documents(spark, base).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    placed = defaultdict(list)
    for r in rows:
        placed[r.sequence_id].append((r.offset, r.length))
    for own in placed.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(placed) <= 1.02 * total / 2048 + 1

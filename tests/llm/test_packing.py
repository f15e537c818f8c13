import random
import struct
import zlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from greenledger.llm import packing


def test_patterns_place_every_item_close_to_the_bound():
    chance = random.Random(0)
    demand = Counter(min(256, 1 + int(chance.expovariate(0.015))) for _ in range(20_000))
    patterns = packing.cutting_patterns(demand, 256)
    placed = Counter()
    for times, items in patterns:
        assert sum(size * n for size, n in items.items()) <= 256
        placed.update({size: n * times for size, n in items.items()})
    assert placed == demand
    assert sum(times for times, _ in patterns) <= 1.01 * sum(s * n for s, n in demand.items()) / 256 + 1
    assert packing.cutting_patterns({}, 256) == []


def check_round_trip(docs, rows, path, sequence):
    encoder = Tokenizer.from_file(path)
    wanted = Counter()
    for doc_id, text in docs:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        wanted.update((doc_id, i, x) for i, x in enumerate(ids))
        for r in (r for r in rows if r.doc_id == doc_id):
            part = ids[r.start:r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part)) and r.doc_tokens == len(ids)
    assert sum(r.length for r in rows) == sum(wanted.values())
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= sequence
    return len(sequences)


def test_pieces_round_trip(spark, tokenizers):
    chance = random.Random(5)
    texts = [" ".join(chance.choice(["the", "of", "zig-zag", "été", "12"]) for _ in range(chance.randint(0, 300)))
             for _ in range(200)]
    path = f"{tokenizers}/byte_bpe_50k.json"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, path, sequence=256).collect()
    used = check_round_trip(enumerate(texts), rows, path, 256)
    assert used <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_odd_rows(odd_docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    rows = packing.pack_documents(odd_docs, path).collect()
    check_round_trip([(r.doc_id, r.text) for r in odd_docs.collect()], rows, path, 2048)
    assert packing.pack_documents(odd_docs.limit(0), path).count() == 0

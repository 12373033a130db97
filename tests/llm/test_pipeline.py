"""All stages of the corpus pipeline, one after the other."""

import re
from collections import Counter, defaultdict

import corpus_pipeline


def test_sequences_hold_what_the_stages_keep(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = defaultdict(set)
    for doc_id, text, *_ in rows:
        texts[doc_id].add(re.sub(r"[\x20\x09-\x0D]+", "", text or ""))
    kept = {p.doc_id for p in pieces} - {None}
    assert kept <= set(texts) and len(kept) > 20
    named = Counter(text for doc_id in kept for text in texts[doc_id])
    assert max(named.values()) == 1 and "" not in named

    sequences, tokens, whole = defaultdict(list), defaultdict(Counter), {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        tokens[p.doc_id][p.start] += 1
        whole[p.doc_id, p.start] = p.length, p.doc_tokens
    for spots in sequences.values():
        end = 0
        for offset, length in sorted(spots):
            assert offset == end
            end += length
        assert end <= 1024
    for doc_id in kept:
        assert len(set(tokens[doc_id].values())) == 1  # every copy is whole
        end = 0
        for start in sorted(tokens[doc_id]):
            length, total = whole[doc_id, start]
            assert start == end
            end += length
        assert end == total

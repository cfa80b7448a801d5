"""Alignment of two vocabularies against a plain computation with the tokenizers themselves."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from govlake.llm.jobs import token_alignment
from govlake.llm.tokens import byte_vocabulary
from tests.conftest import landed_dirs

# Made up for the test: spaces of all kinds, special tokens as text, a character that one vocabulary reads as a space.
ODD = [None, "", " ", "a  b \n\n c", " it's <|endoftext|> é", "x▁y", "a   b 　 c　  d", "a\x00 b\x1c c", "🎉 naïve", "a ", "<s> </s> <0x41>", "tab\t c\n\n  d"]


def plain(texts: dict[int, str | None]) -> set[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelled = byte_vocabulary(folder, False).tokens
    pieces = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(other.id_to_piece, range(32000)))]
    ends = lambda ids, held: [sum(len(held[x]) for x in ids[: k + 1]) for k in range(len(ids))] if len(ids) < 50 else _sums([len(held[x]) for x in ids])
    found = {}
    for key, text in texts.items():
        whole = " " + (text or "")
        a, b = one.encode(whole, add_special_tokens=False).ids, other.encode(text or "")
        if not text or any(b"".join(held[x] for x in ids) != whole.encode() for ids, held in ((a, spelled), (b, pieces))):
            a, b = [], []
        ends_a, ends_b = ends(a, spelled), ends(b, pieces)
        common = sorted(set(ends_a) & set(ends_b))
        groups, low = [], 0
        at_a = at_b = 0
        for end in common:
            to_a, to_b = ends_a.index(end, at_a) + 1, ends_b.index(end, at_b) + 1
            groups.append((a[at_a:to_a], b[at_b:to_b]))
            at_a, at_b = to_a, to_b
        found[key] = (len(a), len(b), groups)
    counts = Counter((x[-1], y[-1]) for _, _, groups in found.values() for x, y in groups)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    rows = set()
    for key, (n_a, n_b, groups) in found.items():
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.add((key, n_a, n_b, len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
                  hashlib.sha256(text.encode()).hexdigest() if links else ""))
    return rows


def _sums(sizes: list[int]) -> list[int]:
    total, out = 0, []
    for size in sizes:
        total += size
        out.append(total)
    return out


def test_odd_texts_equal_a_plain_computation(spark, tmp_path):
    spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD * 2)], "doc_id long, text string, links long").write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in token_alignment(spark, str(tmp_path)).collect()} == plain(dict(enumerate(ODD * 2)))


@pytest.mark.parametrize("data_dir", landed_dirs()[:1])
def test_documents_equal_a_plain_computation(spark, data_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()))
    assert {tuple(r) for r in token_alignment(spark, data_dir).collect()} == plain(texts)


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment(spark, str(tmp_path)).count() == 0

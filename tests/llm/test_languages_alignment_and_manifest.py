"""Language identification, tokenizer alignment and the dataset manifest. All texts here are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import language_id, merkle, token_alignment

DOCS = "doc_id bigint, source string, text string, score string, root string, links string"
WORDS = {
    "en": "the house and with water from this that have little garden where people think about weather",
    "es": "la casa y con agua desde este que tienen pequeño jardín donde las personas piensan sobre clima",
    "de": "das haus und mit wasser aus diesem dass haben kleiner garten wo menschen über wetter denken",
}


def odd_documents(spark):
    """Nulls, ties, repeated rows, empty and very long texts, and columns named like results."""
    texts = ["plain words here", None, "", " ", "a  b\n\n c\td \n  e ", "<|endoftext|> and </s>", "x▁y", "Ñandú 日本語   emoji 🙂",
             "plain words here", "word " * 20_000, "end ", "\x00zero", "1234 it's", "ﬁ Å ﷺ"]
    rows = [(n, ("a", "b", None, "é")[n % 4], text, "s", "r", "l") for n, text in enumerate(texts)]
    rows += [(None, None, "no id", None, None, None), rows[0], rows[0]] + [(n, "big", f"text {n}", "", "", "") for n in range(100, 900)]
    return spark.createDataFrame(rows, DOCS)


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root over all leaves, and each leaf's siblings before and after it."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, place in zip(paths, at):
            run = leaves[place // 3 * 3:place // 3 * 3 + 3]
            path.append(("".join(run[:place % 3]), "".join(run[place % 3 + 1:])))
        leaves, at = [sha(leaves[n:n + 3]) for n in range(0, len(leaves), 3)], [place // 3 for place in at]
    return leaves[0], paths


def test_manifest_equals_a_tree_built_in_one_piece(spark):
    docs = odd_documents(spark)
    rows = docs.withColumn("leaf", merkle.row_digest([F.col("doc_id"), F.col("text")]))
    groups = {}
    for row in rows.collect():
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.text)]
        assert row.leaf == sha(fields)
        groups.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, row.leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, tops = tree([subroot for subroot, _ in trees])
    want = [(g, doc if known else None, leaf, subroot, root, path + top) for g, (subroot, paths), top in zip(order, trees, tops)
            for (known, doc, leaf), path in zip(sorted(groups[g]), paths)]
    proved = merkle.prove(rows).withColumn("folded", merkle.folded_root())
    got = proved.collect()
    assert sorted(str((r.source, r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof])) for r in got) == sorted(map(str, want))
    assert {r.folded for r in got} == {root} and proved.columns[:3] == ["doc_id", "source", "text"]
    assert merkle.prove(rows.limit(0)).collect() == []
    assert [(r.subroot, r.root, r.proof) for r in merkle.prove(rows.filter("doc_id = 3")).collect()] == [
        (r.leaf, r.leaf, []) for r in got if r.doc_id == 3]


@pytest.mark.parametrize(("first", "end", "size"), [(0, 1, 1), (0, 5, 5), (4, 9, 30), (29, 30, 30), (7, 8, 82)])
def test_missing_nodes_are_enough_and_needed(first, end, size):
    leaves = [sha([str(n)]) for n in range(size)]
    nodes = {(0, n): leaf for n, leaf in enumerate(leaves)}
    level, row = 0, leaves
    while len(row) > 1:
        row, level = merkle.above(row), level + 1
        nodes |= {(level, n): digest for n, digest in enumerate(row)}
    missing = merkle.missing_nodes(first, end, size)
    known = {at: nodes[at] for at in missing} | {(0, n): leaves[n] for n in range(first, end)}
    assert merkle.paths_to_root(first, end, size, dict(known)) == tree(leaves)[1][first:end]
    for at in missing:
        with pytest.raises(KeyError):
            merkle.paths_to_root(first, end, size, {k: v for k, v in known.items() if k != at})


def aligned_by_hand(texts):
    """Groups and links from the two libraries' tokens, one text at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, token_alignment.FIRST))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.SECOND))
    found = []
    for text in texts:
        groups, links = [], []
        b = two.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(two.id_to_piece, b))]
        encoding = one.encode(" " + (text or ""), add_special_tokens=False)
        if text and b"".join(pieces) == (" " + text).encode():
            # The byte-level vocabulary writes one character per byte.
            a_ends, b_ends, at = {}, {}, 0
            for number, token in enumerate(encoding.tokens):
                a_ends[at := at + len(token)] = number + 1
            at = 0
            for number, piece in enumerate(pieces):
                b_ends[at := at + len(piece)] = number + 1
            a_from = b_from = 0
            for end in sorted(a_ends.keys() & b_ends.keys()):
                a_ids, b_ids = encoding.ids[a_from:a_ends[end]], b[b_from:b_ends[end]]
                groups.append(",".join(map(str, a_ids)) + "|" + ",".join(map(str, b_ids)))
                links.append((b_ids[-1], a_ids[-1]))
                a_from, b_from = a_ends[end], b_ends[end]
        found.append((";".join(groups), links))
    return found


def test_alignment_equals_both_libraries(spark):
    docs = odd_documents(spark)
    paths = [token_alignment.vocabulary_path(name) for name in (token_alignment.FIRST, token_alignment.SECOND)]
    rows = docs.collect()
    found = aligned_by_hand([r.text for r in rows])
    counts = Counter(link for _, links in found for link in links)
    highest = {}
    for (second, _), count in counts.items():
        highest[second] = max(highest.get(second, 0), count)
    want = [(r.doc_id, r.root, groups, sum(counts[k] == highest[k[0]] for k in links), sum(counts[k] for k in links))
            for r, (groups, links) in zip(rows, found)]
    aligned = token_alignment.align(docs, *paths)
    got = token_alignment.count_links(aligned, batch_rows=3, parts=5).collect()
    assert sorted(str((r.doc_id, r.root, r.groups, r.n_best, r.count_sum)) for r in got) == sorted(map(str, want))
    assert token_alignment.count_links(token_alignment.align(docs.limit(0), *paths)).collect() == []


def test_languages_of_unseen_texts(spark):
    random.seed(1)
    rows = [(n, lang, " ".join(random.choices(WORDS[lang].split(), k=random.randint(4, 60))), "x")
            for n, lang in enumerate(list(WORDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, score string")
    model = language_id.train(docs.filter("doc_id < 120").union(docs.limit(1).selectExpr("doc_id", "null", "text", "score")))
    assert model.languages == ["de", "en", "es"]
    found = language_id.languages(docs.filter("doc_id >= 120"), model).collect()
    assert len(found) == 60 and all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    others = {r.doc_id: (r.lang_pred, r.score) for r in language_id.languages(odd_documents(spark).filter("doc_id < 14"), model).collect()}
    assert {doc for doc, (lang, _) in others.items() if lang == "und"} == {1, 2, 3}
    assert all(0 <= score <= 1 for _, score in others.values())
    nothing = language_id.train(docs.filter("lang is null"))
    assert nothing is None and {r.lang_pred for r in language_id.languages(docs, nothing).collect()} == {"und"}


def test_grams_of_long_texts_equal_those_of_the_whole(monkeypatch):
    import pyarrow as pa

    texts = pa.array(["", None, "Köln " * 50, "short", "über alles in der welt " * 30])
    whole = list(language_id.presence(texts))
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert all((a == b).all() for a, b in zip(whole, language_id.presence(texts), strict=True))

"""Word coding, tokenizer alignment, conversation repair and redaction against
plain versions. All texts, conversations and credentials are made up for the
tests."""

import hashlib
import heapq
import itertools
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chainlens.llm import alignment, conversations, credentials, near_duplicates, pair_merges
from chainlens.llm.queries import repaired_conversations
from chainlens.llm.quotes import reply_conversations
from chainlens.llm.tokens import default_vocabulary

ODD = "aAbBsT'’ \t\n\x1c\x85\xa0　éÉ́ΣσİIßẞ漢字1٣½²!?.-_<|>​\U0001F600ǅ▁\x00"
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    out = ["".join(rng.choice(ODD) for _ in range(rng.randint(0, 70))) for _ in range(600)]
    return [*out, None, "", " ", "a ", "  a  b", "I'LL don't", "<|endoftext|>A<|startoftext|>", "<s> </s>", "ab" * 700,
            "the cat sat. " * 60, "漢字" * 300 + " a b", *("x" * n for n in (2, 3, 512, 513, 1024, 1025))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A further column has the name of one that the operators use inside.
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)


def test_word_ids_and_their_text_equal_the_library(docs, texts):
    library = Tokenizer.from_file(pair_merges.word_vocabulary())
    path = pair_merges.word_vocabulary()
    found = pair_merges.decode_ids(pair_merges.encode_texts(docs, path), path).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.text) == (ids, library.decode(ids, skip_special_tokens=False)), texts[r.doc_id]
    assert pair_merges.decode_ids(pair_merges.encode_texts(docs.limit(0), path), path).count() == 0


def plain_alignment(text, a, b, names):
    """Numbers of tokens, groups as text and links, from byte ranges."""
    ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
    if not text or any(b"".join(n[i] for i in side) != f" {text}".encode() for n, side in zip(names, ids)):
        return 0, 0, "", Counter()
    ranges = []
    for n, side in zip(names, ids):
        ends = list(itertools.accumulate(len(n[i]) for i in side))
        ranges.append(list(zip([0, *ends], ends, side)))
    groups, low = [], 0
    for cut in sorted({r[1] for r in ranges[0]} & {r[1] for r in ranges[1]}):
        groups.append("|".join(",".join(str(i) for _, end, i in side if low < end <= cut) for side in ranges))
        low = cut
    links = Counter((i, j) for s, e, i in ranges[0] for t, f, j in ranges[1] if s < f and t < e)
    return len(ids[0]), len(ids[1]), ";".join(groups), links


@pytest.mark.parametrize("range_bytes", [1 << 16, 40])
def test_alignment_equals_byte_ranges(docs, texts, range_bytes):
    made = alignment.Aligner(default_vocabulary(), PIECES)
    b = SentencePieceProcessor(model_file=PIECES)
    want = [plain_alignment(t, made.a, b, (made.a_bytes, made.b_bytes)) for t in texts]
    count = sum((links for *_, links in want), Counter())
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    found = alignment.score_links(alignment.align_tokens(docs, default_vocabulary(), PIECES, range_bytes=range_bytes), len(made.b_bytes)).collect()
    assert len(found) == len(texts)
    for r in found:
        n_a, n_b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups), texts[r.doc_id]
        assert r.n_groups == (len(groups.split(";")) if groups else 0)
        assert (r.n_links, r.count_sum) == (links.total(), sum(n * count[p] for p, n in links.items()))
        assert r.n_best == sum(n for p, n in links.items() if count[p] == best[p[1]])


def test_joining_fragments_is_associative():
    rng = random.Random(9)
    for _ in range(300):
        sides = [sorted((e, rng.randint(1, 9)) for e in rng.sample(range(1, 30), rng.randint(0, 12))) for _ in "ab"]
        one, two = sorted(rng.sample(range(30), 2))
        parts = [alignment.fragment(*([t for t in s if low < t[0] <= high] for s in sides)) for low, high in ((0, one), (one, two), (two, 30))]
        x, y, z = parts
        assert alignment.joined(alignment.joined(x, y), z) == alignment.joined(x, alignment.joined(y, z)) == alignment.fragment(*sides)


def plain_repair(messages):
    """Least cost and edits by one search over (cost, edits)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(messages) and last in ("", "a"):
            return cost, edits
        to = [r for r in follow[last] if r != "s"]
        found = [(5, "I", i, r) for r in to]
        if i < len(messages):
            m = messages[i]
            found.append((2, "D", i + 1, last))
            if m != "x":
                found += [(1 + 5 * m.isupper(), "R", i + 1, r) for r in to if r != m.lower()]
                found += [(5 * m.isupper(), "K", i + 1, r) for r in follow[last] if r == m.lower()]
        for step, edit, j, r in found:
            heapq.heappush(heap, (cost + step, edits + edit, j, r))


def test_cheapest_edits_equal_one_search():
    rng = random.Random(3)
    for _ in range(3000):
        m = "".join(rng.choice("suaoSUAOxuuaa") for _ in range(rng.randint(0, 12)))
        assert conversations.cheapest_edits(m) == plain_repair(m), m


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two"), (2, 4, "user", " \n"),
        (3, None, None, None), (4, 0, "assistant", "Yes."), (4, 1, "assistant", "No."), (5, 0, "user", "Why?"),
    ]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    every = spark.createDataFrame([(i,) for i in range(7)], "conv_id long")
    found = {r.conv_id: r for r in repaired_conversations(turns, every).collect()}
    want = {
        0: ((0, 0, 0, 0, 0, 0, ""), ""), 1: ((0, 0, 0, 0, 0, 0, "KKK"), "system:Be kind.\nuser:Hi!\nassistant:Hello."),
        2: ((2, 1, 1, 1, 1, 8, "DDDD"), ""), 3: ((0, 1, 0, 0, 0, 2, "D"), ""),
        4: ((0, 0, 0, 0, 1, 1, "RK"), "user:Yes.\nassistant:No."), 5: ((0, 0, 0, 0, 0, 2, "D"), ""), 6: ((0, 0, 0, 0, 0, 0, ""), "")}
    for i, (numbers, text) in want.items():
        assert tuple(found[i])[1:] == (*numbers, hashlib.sha256(text.encode()).hexdigest()), found[i]
    assert repaired_conversations(turns.limit(0), every).count() == 7


def test_redaction_of_many_parts_and_of_none(spark, scratch_dir):
    keys = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000)]
    rows = [(1, " é ".join(keys), 5, "x"), (2, None, 6, "y"), (3, "", 7, None), (4, "nothing here", 8, "z")]
    spark.createDataFrame(rows, "doc_id long, text string, n int, keep string").write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    found = {r.doc_id: tuple(r)[1:] for r in credentials.redact_credentials(docs, length="n").collect()}
    clean = " é ".join(["[removed]"] * len(keys))
    assert found == {1: (clean, len(clean), "x"), 2: (None, 6, "y"), 3: ("", 7, None), 4: ("nothing here", 8, "z")}
    assert credentials.redact_credentials(docs.limit(0)).count() == 0


def test_near_duplicates_keep_columns_named_like_inner_ones(spark):
    text = " ".join("abcdefghij")
    rows = [(1, text, 5, "x"), (2, text, 6, "y"), (3, None, 7, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int, same_text string")
    assert sorted(map(tuple, near_duplicates.drop_near_duplicates(docs).collect()), key=lambda r: r[0]) == [rows[0], rows[2]]


def test_messages_without_lines_answer_nothing(spark):
    schema = "message_id long, sent long, text string"
    assert reply_conversations(spark.createDataFrame([], schema)).count() == 0
    blank = reply_conversations(spark.createDataFrame([(1, 1, " \n"), (2, 2, None)], schema)).collect()
    assert {(r.message_id, r.conversation_id, r.parent_id) for r in blank} == {(1, 1, None), (2, 2, None)}

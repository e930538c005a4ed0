"""Token ids against tiktoken and their exact round trip; collapsed conversations against plain prefix tests."""

import hashlib
import os
import random

import tiktoken
from agora.llm import bpe, chats
from agora.llm.queries import ranks_path


def test_tokens_match_tiktoken(spark):
    rng = random.Random(1)
    ranks = bpe.read_ranks(ranks_path())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", " ", "\n\n  x", "It's 2024, isn't it?", "<|endoftext|>", "caf\u00e9 \U0001F600\u200d\U0001F525 \u4f60\u597d", "\x00\x01", "a" * 5000, "\t \u00a0 end  "]
    texts += ["".join(rng.choice("ab \n'st9\u0111\u00df!") for _ in range(rng.randrange(400))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, token_ids string, encoded string")
    rows = {r["doc_id"]: r for r in bpe.token_digests(docs, ranks_path()).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for k, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert rows[k]["n_tokens"] == len(ids)
        assert rows[k]["ids_sha256"] == digest(" ".join(map(str, ids)).encode())
        assert rows[k]["decoded_sha256"] == digest((text or "").encode())
    assert bpe.token_digests(docs.limit(0), ranks_path()).collect() == []
    vocabulary = bpe.shared_ranks(spark, ranks_path())
    stored = bpe.tokenized(docs, vocabulary)
    assert stored.columns == ["doc_id", "text", "encoded", "token_ids", "decoded"]
    decoded = stored.select("text", bpe.decoder(vocabulary)("token_ids").alias("again")).collect()
    assert all(bytes(r["again"]) == (r["text"] or "").encode() for r in decoded)


def test_vocabulary_is_outside_the_package():
    assert not os.path.abspath(ranks_path()).startswith(os.path.dirname(os.path.abspath(bpe.__file__)))


def test_only_maximal_conversations_stay(spark):
    # Made-up turns: every conversation is a list of short texts by alternating roles.
    rng = random.Random(2)
    talks = {k: [rng.choice("ab") for _ in range(rng.randrange(1, 7))] for k in range(120)}
    rows = [(k, i, "user" if i % 2 == 0 else "assistant", t, "x") for k, turns in talks.items() for i, t in enumerate(turns)]
    rows += rows[:10] + [(None, 0, "user", "a", "x"), (900, None, None, None, None), (901, 0, "user", "", "x"), (901, None, "user", "z" * 200_000, "x")]
    logged = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {r["conv_id"]: r for r in chats.format_chats(logged).collect()}
    begun = {tuple(t[:n]) for t in talks.values() for n in range(1, len(t))}
    expected = {}
    for k, turns in sorted(talks.items()):
        if tuple(turns) not in begun:
            expected.setdefault(tuple(turns), k)
    assert set(found) == {*expected.values(), 900, 901}
    for turns, k in expected.items():
        assert found[k]["text"] == "".join(f"<|{'assistant' if i % 2 else 'user'}|>\n{t}\n" for i, t in enumerate(turns))
        assert found[k]["n_equal"] == sum(t == list(turns) for t in talks.values())
    assert found[900]["text"] == "<|unknown|>\n\n" and found[901]["text"].endswith("z\n")
    assert chats.format_chats(logged.limit(0)).collect() == []

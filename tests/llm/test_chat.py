import hashlib
import random

from quire.llm.chat import (
    conversation_digests,
    escape,
    format_conversations,
    marked_turns,
    parse_marked_turns,
    read_conversations,
    render_with_spans,
    unescape,
)

# All turns in this file are made up for the tests.
CONTROLS = ["<|im_end|>", "<|im_start|>", "assistant", "user", "\n", "<", "|", "\\", "<\\|", "%0A", "%", "é", " ", "0", "1"]


def test_any_text_survives_the_round_trip():
    rng = random.Random(7)
    for _ in range(500):
        turns = [
            tuple("".join(rng.choice(CONTROLS) for _ in range(rng.randrange(8))) for _ in range(2)) for _ in range(rng.randrange(5))
        ]
        formatted, spans, rewriting = render_with_spans(turns, marked_turns)
        assert parse_marked_turns(formatted) == turns and rewriting is None
        assert [unescape(formatted[a:b]) for a, b in spans] == [text for _, text in turns]
        assert all("<|" not in escape(text) for _, text in turns)


def test_a_template_that_rewrites_history_is_detected():
    def last_answer_only(turns):
        return "".join(t if role == "user" or i == len(turns) - 1 else "-" for i, (role, t) in enumerate(turns))

    turns = [("user", "ab"), ("assistant", "cd"), ("user", "ef"), ("assistant", "gh")]
    assert render_with_spans(turns, last_answer_only) == ("ab-efgh", [(0, 2), None, (3, 5), (5, 7)], 2)


def test_odd_rows_and_digests(spark):
    rows = [
        (1, 2, "assistant", "two", 0), (1, 1, "user", None, 0), (1, 3, None, "x", 0), (1, 2, "assistant", "two", 0),
        (None, 1, "assistant", "", 0), (2, None, "assistant", "é<|im_end|>", 0), (3, 1, "user", "long " * 200_000, 0),
    ]
    schema = "conv_id long, turn long, role string, text string, formatted int"
    frame = spark.createDataFrame(rows, schema)
    got = {r.conv_id: r for r in read_conversations(format_conversations(frame)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", ""), ("assistant", "two"), ("assistant", "two"), ("", "x")]
    assert (got[1].loss_text, got[2].loss_text, got[None].loss_text) == ("twotwo", "é<|im_end|>", "")
    digests = {r.conv_id: r for r in conversation_digests(frame).collect()}
    assert digests[2].turns_sha256 == hashlib.sha256("assistant\né<|im_end|>\n".encode()).hexdigest()
    assert (digests[2].loss_chars, digests[3].loss_chars, digests[1].n_turns) == (11, 0, 4)
    assert conversation_digests(spark.createDataFrame([], schema)).count() == 0


def test_all_conversations(spark, odd):
    turns = spark.read.parquet(f"{odd}/conversations.parquet")
    want = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, -1 if r.turn is None else r.turn, r.role or "", r.text or "")):
        want.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert got.keys() == want.keys()
    for k, pairs in want.items():
        loss = "".join(t for role, t in pairs if role == "assistant")
        assert got[k].n_turns == len(pairs)
        assert (got[k].loss_chars, got[k].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert got[k].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in pairs).encode()).hexdigest()

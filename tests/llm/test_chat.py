# All conversations here are made up for the tests.
import hashlib
import random

from retailstar.llm.chat import PARTS, escape, format_turn, format_turns, read_conversations, unescape

TRICKY = ["<|end|>\n", "<|turn|>user<|text|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "|", "<\\|", "[\\\\/INST]", "<<SYS>>", "é\n", ""]


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(rng.choices(TRICKY, k=rng.randrange(8)))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_conversations_read_back_as_written(spark):
    rng = random.Random(1)
    turns = {
        c: [(t, rng.choice(["user", "assistant", "system", "</s>\n"]), "".join(rng.choices(TRICKY + ["word "], k=9))) for t in range(rng.randrange(1, 9))]
        for c in range(60)
    }
    turns[100] = [(t, "assistant", f"turn {t}") for t in range(3000)]
    turns[101] = [(0, None, None), (1, "assistant", None), (2, "assistant", "long " * 100_000)]
    turns[None] = [(0, "assistant", "no id")]
    rows = [(c, t, r, x, "z") for c, own in turns.items() for t, r, x in own]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: tuple(r)[1:5] for r in read_conversations(format_turns(frame)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = {}
    for c, own in turns.items():
        loss = "".join(x or "" for _, r, x in own if r == "assistant")
        expected[c] = len(own), sha("".join(f"{r or ''}\n{x or ''}\n" for _, r, x in own)), len(loss), sha(loss)
    assert got == expected
    assert read_conversations(format_turns(frame.limit(0))).count() == 0


def test_repeated_turns_are_in_a_fixed_order(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "user", "last"), (1, 0, "user", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = read_conversations(format_turns(frame)).collect()
    assert row.n_turns == 4
    assert row.turns_sha256 == hashlib.sha256(b"user\na\nuser\na\nuser\nb\nuser\nlast\n").hexdigest()


def test_parts_become_ordered_placeholders(spark):
    part = lambda kind, **x: {k: x.get(k) for k in ("text", "ref", "width", "height", "seconds", "pages")} | {"type": kind}
    parts = [
        part("text", text="See <"), part("text", text="|end|> "), part("image", ref="a.png", width=57, height=28), part("image", ref="b.png"),
        part("text", text=" and "), part("audio", ref="c.wav", seconds=1.5), part("document", ref="d.pdf", pages=2), None,
        part("tool", text="!"), part("video"),
    ]
    turn = format_turn("assistant", parts)
    text = turn["formatted"]
    assert text == "<|turn|>assistant<|text|>See <\\|end|> <|image|><|image|> and <|audio|><|document|>!<|end|>\n"
    assert text[turn["loss_start"]:turn["loss_end"]] == text[25:-8]
    assert [(a["ref"], a["tokens"]) for a in turn["attachments"]] == [("a.png", 3), ("b.png", 1), ("c.wav", 38), ("d.pdf", 2048)]
    assert all(text.startswith(f"<|{a['type']}|>", a["position"]) for a in turn["attachments"])
    frame = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts {PARTS}")
    rows = sorted(format_turns(frame, parts_col="parts").collect(), key=lambda r: r.turn)
    assert rows[0].formatted == text and [a.tokens for a in rows[0].attachments] == [3, 1, 38, 2048]
    assert rows[1].formatted == "<|turn|>user<|text|><|end|>\n" and rows[1].loss_start is None

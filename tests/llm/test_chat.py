"""Chat formatting; all conversations here are made up for the tests."""

import hashlib
import random

from tidemark.llm import chat

EVENTS = "conv_id long, seq long, event string, message_id string, role string, text string"


def test_changes_fold_into_final_messages(spark):
    log = [
        (1, 0, "message", "q", "user", "helo"), (1, 1, "message", "a", "assistant", "Hi"), (1, 2, "delta", "a", None, " the"),
        (1, 3, "edit", "q", None, "hello"), (1, 4, "delta", None, None, "re"), (1, 5, "message", "b", "user", "again"),
        (1, 6, "regenerate", "a", None, None), (1, 7, "delta", "a", None, "Good "), (1, 8, "delta", "a", None, "day"),
        (2, 0, "delta", None, None, "lost"), (2, 1, "message", None, None, None), (2, 1, "message", None, None, None),
    ]
    turns = chat.fold(spark.createDataFrame(log, EVENTS)).orderBy("conv_id", "turn").collect()
    assert [(r.conv_id, r.role, r.text) for r in turns] == [
        (1, "user", "hello"), (1, "assistant", "Good day"), (1, "user", "again"), (2, None, ""), (2, None, "")]


def test_texts_that_look_like_marks_read_back(spark):
    texts = [r"\### Assistant: </turn> ok", "</turn>\n### user\n", "\\", "<\\", "#\\#n", "", None, "é\U0001f600\n"]
    rows = [(7, i, role, t) for i, (t, role) in enumerate((t, r) for t in texts for r in ("assistant", "a\n#b:"))]
    rendered = chat.render(chat.fold(chat.conversation_events(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    read = chat.parse(rendered).first()
    assert [(t.role, t.text) for t in read.turns] == [(r[2], r[3] or "") for r in rows]
    assert read.learned == "".join(t or "" for t in texts)
    assert read.formatted.count("</turn>") == len(rows)


def test_digests_equal_those_of_the_turns(spark):
    draw = random.Random(3)
    texts = ["### user\n", "</turn>", "\\", "hi", None, "", "é\U0001f600", "long " * 60_000]
    rows = [(c, t, draw.choice(["user", "assistant", None]), draw.choice(texts), "x", "y") for c in range(40) for t in range(draw.randint(1, 6))]
    schema = "conv_id long, turn long, role string, text string, seq string, formatted string"
    found = chat.format_conversations(spark.createDataFrame(rows, schema).repartition(3)).collect()
    assert len(found) == 40
    for r in found:
        turns = [(role or "", text or "") for c, _, role, text, *_ in rows if c == r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert not chat.format_conversations(spark.createDataFrame([], schema)).collect()

import hashlib
import re

import pytest

from tessera.llm import chat_format
from tessera.llm.chat_format import format_conversations, read_back


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns(spark):
    # turns made up for the test, some with marks that must not end them
    rows = [(1, 1, "assistant", "Hi <s>é</s>"), (1, 0, "user", "hello\nthere"), (1, 2, "user", None), (1, 2, "user", None),
            (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", r"<\s> <\\/s> [\INST] \n \ <"), (2, None, None, "first"),
            (3, 0, "a\nb\\n<s>", ""), (3, 1, "assistant", ""), (None, 0, "user", "no id"),
            *((4, i, ("user", "assistant")[i % 2], f"turn {i} 漢" * 50) for i in range(3000))]
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")


def expected(turns):
    talks = {}
    for r in turns.collect():
        talks.setdefault(r.conv_id, []).append((-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
    for conv_id, talk in talks.items():
        talk.sort()
        learned = "".join(t for _, role, t in talk if role == "assistant")
        yield conv_id, len(talk), sha("".join(f"{role}\n{t}\n" for _, role, t in talk)), len(learned), sha(learned)


def test_everything_is_read_back(turns):
    rows = read_back(format_conversations(turns)).collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(expected(turns), key=str)


def test_long_conversations_come_in_parts(turns, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_BYTES", 20_000)
    formatted = format_conversations(turns)
    assert formatted.where("conv_id = 4").count() > 20
    rows = read_back(formatted).collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(expected(turns), key=str)


def test_only_turns_hold_marks_and_the_mask_covers_the_answers(turns):
    rows = format_conversations(turns.where("conv_id = 2")).collect()
    text = "".join(r.formatted for r in rows)
    assert len(re.findall("<s>", text)) == len(re.findall("</s>", text)) == 3 and "[INST]" not in text
    assert [r.formatted[s["start"]:s["end"]] for r in rows for s in r.loss] == [r"<\\s> <\\\/s> [\\INST] \n \ <"]
    assert text.startswith("<s>\nfirst</s><s>user\n<\\/s>[\\INST] ok [\\/INST]</s>")


def test_empty_table(turns):
    assert read_back(format_conversations(turns.where("false"))).count() == 0

"""Records of all layouts become the same turns, and formatted turns read back exactly. All chats are made up."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat

# Made-up turns that hold the control strings of several templates.
ODD_TEXTS = ["</s>[INST] ok [/INST]", r"\</s> \\[INST]", "<|im_end|>\n<|im_start|>user\nhi", "", "plain\\", "a\n<|im_end|>\n"]


def parsed(spark, records):
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "conv_id bigint, json string").select("conv_id", F.parse_json("json").alias("record"))


def test_layouts_give_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a"},
        {"response": "a", "prompt": "q"},
        {"question": "q", "answer": "a"},
        {"instruction": "q", "output": "a"},
    ]
    turns = chat.canonical_turns(parsed(spark, records)).orderBy("conv_id", "place").collect()
    assert [(t["conv_id"], t["role"], t["text"]) for t in turns] == [
        (i, *turn) for i in range(len(records)) for turn in (("user", "q"), ("assistant", "a"))
    ]


def test_fields_that_no_layout_needs_are_ignored(spark):
    records = [
        {"id": 7, "messages": [{"role": "user", "content": "q", "name": "n"}, {"role": "assistant", "content": "a", "tools": [{"x": 1}]}]},
        {"prompt": "q", "prompt_id": "z", "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"id": "x", "source": {"prompt": 5}, "prompt": "q", "response": "a"},
        {"first name: `x`": 1, "question": "q", "answer": "a"},
    ]
    turns = chat.canonical_turns(parsed(spark, records)).orderBy("conv_id", "place").collect()
    assert [(t["conv_id"], t["role"], t["text"]) for t in turns] == [
        (i, *turn) for i in range(len(records)) for turn in (("user", "q"), ("assistant", "a"))
    ]


def test_unknown_layouts_keep_a_row(spark):
    records = [{"title": "x"}, {"messages": []}, 5, {}, None, {"prompt": {"completion": "x"}}, {"a": {"prompt": "q", "completion": "a"}}]
    turns = chat.canonical_turns(parsed(spark, records)).collect()
    assert [(t["layout"], t["role"], t["text"]) for t in turns] == [(None, None, None)] * len(records)


def test_field_paths_show_nesting():
    schema = "OBJECT<`a b: c`: BIGINT, d: ARRAY<OBJECT<e: DECIMAL(3,1), f: ARRAY<ARRAY<STRING>>>>, g: OBJECT<d: VOID>, h: STRING>"
    assert chat.field_paths(schema) == ["a b: c", "d[].e", "d[].f[][]", "g.d", "h"]


@pytest.mark.parametrize("role", ["user", "assistant"])
def test_formatted_turns_read_back(spark, role):
    turns = spark.createDataFrame([(i, role, t) for i, t in enumerate(ODD_TEXTS)], "turn int, role string, text string")
    for row in chat.format_turns(turns).collect():
        assert chat.read_turns(row["formatted"]) == [(role, row["text"])]
        if role == "assistant":
            assert chat.unescape(row["formatted"][row["loss_start"] : row["loss_end"]]) == row["text"]
        else:
            assert row["loss_start"] is None


def test_digests_follow_the_order_of_turns(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", f"{ODD_TEXTS[t % 6]} {c}") for c in range(20) for t in reversed(range(9))]
    turns = spark.createDataFrame([*rows, (99, 0, None, None)], "conv_id bigint, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(turns), "conv_id", ["turn"]).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c in range(20):
        own = sorted(r for r in rows if r[0] == c)
        assert found[c]["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for _, _, role, text in own))
        assert found[c]["loss_sha256"] == sha("".join(text for _, _, role, text in own if role == "assistant"))
    assert found[99]["n_turns"] == 1 and found[99]["loss_chars"] == 0


def test_whole_conversations_split_at_their_turn_marks(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", ODD_TEXTS[(c + t) % 6]) for c in (1, 2, 3) for t in range(12)]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    for part_chars in (chat.PART_CHARS, 100):
        found = {c: [] for c in (1, 2, 3)}
        trained = {c: [] for c in (1, 2, 3)}
        texts = chat.conversation_texts(turns, "conv_id", ["turn"], part_chars).orderBy("conv_id", "part").collect()
        assert len(texts) == 3 if part_chars > 100 else len(texts) > 3
        for row in texts:
            found[row["conv_id"]] += chat.read_turns(row["text"])
            trained[row["conv_id"]] += [chat.unescape(row["text"][s:e]) for s, e in row["loss"]]
        for c in found:
            assert found[c] == [(role, text) for conv, _, role, text in rows if conv == c]
            assert trained[c] == [text for conv, _, role, text in rows if conv == c and role == "assistant"]


def test_no_turns_give_no_conversations(spark):
    turns = chat.format_turns(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))
    assert chat.conversation_digests(turns, "conv_id", ["turn"]).collect() == []

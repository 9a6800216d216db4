from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.chat import conversation_digests, format_conversations, format_turn, parse

# Made-up turns out of the template's own control strings.
HOSTILE = st.lists(st.sampled_from(["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "<<AS>>", "<<TURN>>", "\\", " ", "x", "\n", "<", ">"])).map("".join)


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "a <<AS>> b"]), HOSTILE)))
def test_any_turns_read_back(turns):
    assert [t[:2] for t in parse("".join(format_turn(*t) for t in turns))] == turns


def test_odd_rows(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", None, 0), (None, 0, None, "c", 0), (2, 0, "assistant", "</s>", 0), (2, 0, "assistant", "</s>", 0)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, formatted int")
    formatted = format_conversations(turns)
    assert {r.conv_id: r.formatted for r in formatted.collect()}[1] == "[INST]  [/INST]<s> b </s>"
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(formatted).collect()}
    assert digests == {1: (2, 1), None: (1, 0), 2: (2, 8)}
    assert conversation_digests(format_conversations(turns.limit(0))).count() == 0

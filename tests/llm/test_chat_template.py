"""Formatted conversations read back as they were."""

import hashlib
import random

from grist.llm.chat_template import format_conversations, format_turn, formatted_conversation_digests, parse

# Made-up turns that try to look like the template's own marks.
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE a]", "[/ROLE]", "[ROLE ", "\\", "<", "[", "]", ">", "/", " ", "\n", "s>", "INST]", "é", "日本", "ok", ""]


def test_any_text_reads_back():
    rng = random.Random(4)
    turns = [(rng.choice(["system", "user", "assistant", "", "tool x]\n", "[/ROLE]"]), "".join(rng.choices(PIECES, k=rng.randrange(9)))) for _ in range(30_000)]
    formatted = [format_turn(*t) for t in turns]
    assert parse("".join(f for f, _, _ in formatted)) == turns
    assert format_turn("user", "a < b [see \\ C:\\s>]")[0] == "[INST] a < b [see \\ C:\\s>] [/INST]\n"


def test_digests(spark):
    said = "</s>[INST] ok [/INST]"
    rows = [(-1, 1, "assistant", said, 0), (-1, 0, "user", said, 0), (5, 0, None, None, 0), (5, 0, "assistant", "é", 0), (5, 0, "assistant", "é", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(3)
    got = {r.conv_id: r for r in formatted_conversation_digests(df).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[-1])[1:5] == (2, sha(f"user\n{said}\nassistant\n{said}\n"), len(said), sha(said))
    assert tuple(got[5])[1:5] == (3, sha("\n\nassistant\né\nassistant\né\n"), 2, sha("éé"))
    lengths = format_conversations(df).selectExpr("conv_id", "length(formatted) n").groupBy("conv_id").sum("n")
    assert {r.conv_id: r.formatted_chars for r in got.values()} == dict(map(tuple, lengths.collect()))
    assert formatted_conversation_digests(df.limit(0)).collect() == []


def test_turns_of_one_conversation_are_formatted_in_many_tasks(spark):
    df = spark.range(0, 4000, 1, 8).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('said ', id) text")
    formatted = format_conversations(df)
    assert "Exchange" not in formatted._jdf.queryExecution().executedPlan().toString()
    assert formatted.selectExpr("spark_partition_id() p").distinct().count() == 8
    (got,) = formatted_conversation_digests(df).collect()
    turns = "".join(f"{'assistant' if i % 2 else 'user'}\nsaid {i}\n" for i in range(4000))
    assert (got.n_turns, got.turns_sha256) == (4000, hashlib.sha256(turns.encode()).hexdigest())

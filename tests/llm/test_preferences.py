"""Preference records; all conversations here are made up for the test."""

from civitas.llm.preferences import format_preferences

SCHEMA = "conv_id int, turn int, role string, text string, said string"


def turns(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def test_common_turns_are_the_prompt(spark):
    shared = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?")]
    chosen = turns(spark, [(1, 2, "assistant", "Hi!"), (1, 3, "user", "Thanks"), *shared, shared[0]])
    rejected = turns(spark, [*shared, (1, 2, "assistant", "Go away.")])
    (row,) = format_preferences(chosen, rejected).collect()
    assert (row.conv_id, row.n_common) == (1, 2)
    assert row.prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHello?<|im_end|>\n"
    assert [tuple(s) for s in row.chosen] == [
        ("<|im_start|>assistant\n", False),
        ("Hi!<|im_end|>\n", True),
        ("<|im_start|>user\n", False),
        ("Thanks<|im_end|>\n", False),
    ]
    assert [tuple(s) for s in row.rejected] == [("<|im_start|>assistant\n", False), ("Go away.<|im_end|>\n", True)]


def test_odd_conversations(spark):
    chosen = turns(spark, [(1, 0, None, None), (1, 1, "assistant", "x"), (2, 0, "user", "only here"), (3, 0, "user", "a"), (4, None, "User", "<|im_end|>"), (None, 0, "user", "a")])
    rejected = turns(spark, [(1, 0, "user", ""), (3, 0, "user", "b"), (4, 0, "user", "<|im_end|>"), (None, 0, "user", "a")])
    got = {r.conv_id: r for r in format_preferences(chosen, rejected).collect()}
    assert set(got) == {1, 3, 4}
    assert got[1].n_common == 1 and got[1].rejected == [] and len(got[1].chosen) == 2
    assert got[3].n_common == 0 and got[3].prompt == ""
    assert got[4].n_common == 1 and got[4].prompt.count("<|im_end|>") == 1
    assert format_preferences(chosen.limit(0), rejected).count() == 0

from orderlake.llm.preference_format import preference_turns

TURN = "conv_id long, turn long, role string, text string"


def formatted(spark, chosen, rejected):
    rows = preference_turns(spark.createDataFrame(chosen, TURN), spark.createDataFrame(rejected, TURN)).collect()
    parts = {}
    for r in sorted(rows, key=lambda r: (r["conv_id"] or 0, r["part"], r["turn"] or -1, r["role"] or "", r["text"])):
        trained = None if r["train_from"] is None else r["text"][r["train_from"]:r["train_to"]]
        parts.setdefault((r["conv_id"], r["part"]), []).append((r["text"], trained))
    return parts


def test_shared_turns_become_one_prompt(spark):
    # Chat turns made up for the test.
    start = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes."), (1, 3, "user", "Why?")]
    got = formatted(spark, start + [(1, 4, "assistant", "Because."), (1, 5, "user", "Ok")],
                    start + [(1, 4, "assistant", "No idea.")])
    assert [t for t, _ in got[1, "prompt"]] == [f"<|im_start|>{r}\n{t}<|im_end|>\n" for _, _, r, t in start]
    assert all(trained is None for _, trained in got[1, "prompt"])
    assert [trained for _, trained in got[1, "chosen"]] == ["Because.<|im_end|>", None]
    assert [trained for _, trained in got[1, "rejected"]] == ["No idea.<|im_end|>"]


def test_later_equal_turns_are_no_prompt(spark):
    got = formatted(spark, [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c")],
                    [(1, 0, "user", "a"), (1, 1, "assistant", "x"), (1, 2, "user", "c")])
    assert len(got[1, "prompt"]) == 1 and len(got[1, "chosen"]) == len(got[1, "rejected"]) == 2


def test_odd_turns(spark):
    # Null columns, repeated turns and one-sided conversations, made up for the test.
    same = [(None, 0, None, None), (2, None, "user", "q"), (2, 0, "user", "r"), (2, 0, "user", "r")]
    got = formatted(spark, same + [(3, 0, "user", "alone")], same)
    assert got[None, "prompt"] == [("<|im_start|>user\n<|im_end|>\n", None)]
    assert len(got[2, "prompt"]) == 3 and set(got) == {(None, "prompt"), (2, "prompt"), (3, "chosen")}
    assert formatted(spark, [], []) == {}
    once = formatted(spark, [(4, 0, "user", "r"), (4, 0, "user", "r")], [(4, 0, "user", "r")])
    assert len(once[4, "chosen"]) == 2 and len(once[4, "rejected"]) == 1

from cognilake.llm import threads

MESSAGES = "conv_id long, turn long, role string, text string, thread int, PARENT string"


def build(spark, rows, **options):
    found = threads.format_threads(spark.createDataFrame([(*r, 1, "x") for r in rows], MESSAGES), **options).collect()
    return {(r.thread, r.part): r for r in found}


def test_parse_levels_and_lines():
    parts, lines, quotes = threads.parse("> > Old  line\n>> old LINE\n>\n>new\n--\nanswer > 3\n\n> ")
    assert [p["text"] for p in parts] == ["> > Old  line", ">> old LINE\n>", ">new", "--\nanswer > 3\n", "> "] and len(lines) == 1
    assert [p["quote"] is None for p in parts] == [False, False, False, True, True]
    assert [q["level"] for q in quotes] == [2, 2, 1] and quotes[0]["line"] == quotes[1]["line"]


def test_replies_follow_their_quotes(spark):
    # A made-up thread: 2 and 4 answer 1, 3 answers 2, 5 opens another exchange, 6 quotes what nobody said.
    rows = [(7, 1, "user", "how are you\nwhat is new"), (7, 2, "bot", "> How  are you\nfine"), (7, 3, "user", "> > how are you\n> fine\ngood"),
            (7, 4, "bot", "> what is new\nnothing"), (7, 5, "user", "other topic"), (7, 6, "bot", "> never said\nhm"), (7, 6, "bot", "> never said\nhm")]
    found = build(spark, rows)[7, 0]
    assert [(m.number, m.parent, m.depth, m.text) for m in found.messages] == [
        (1, None, 0, "how are you\nwhat is new"), (2, 1, 1, "fine"), (4, 1, 1, "nothing"), (3, 2, 2, "good"), (5, None, 0, "other topic"), (6, None, 0, "> never said\nhm")]
    assert found.chat.startswith("<|user|>\nhow are you\nwhat is new\n<|end|>\n<|bot|>\nfine\n<|end|>\n")


def test_long_chain_in_parts(spark):
    rows = [(1, i, "user", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(70)]
    found = build(spark, rows, part=30)
    assert [len(found[1, k].messages) for k in range(3)] == [30, 30, 10]
    assert [m.depth for k in range(3) for m in found[1, k].messages] == list(range(70))


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a word"), (None, 2, None, "> a word\nb"), (3, None, "user", None), (3, 1, "user", ""), (3, 2, "user", "> a word\n" + "long " * 50000)]
    found = build(spark, rows)
    assert [(m.number, m.parent) for m in found[None, 0].messages] == [(1, None), (2, 1)]
    assert len(found[3, 0].messages) == 3 and "<|unknown|>" in found[None, 0].chat
    assert build(spark, []) == {}


def test_own_lines_that_look_like_quotes_stay(spark):
    # A made-up exchange with program output.
    rows = [(1, "user", "How do I add numbers?"), (2, "assistant", "> How do I add numbers?\n>\nLike this:\n>>> sum([1,2])\n3"),
            (3, "user", "> >>> sum([1,2])\nAnd three?\n>"), (4, "assistant", "> And three?\n> never said\n>>> sum([1,2])\n6")]
    table = spark.createDataFrame([("t", *r) for r in rows], "conv_id string, turn int, role string, text string")
    found = {r.number: (r.parent, r.text) for r in threads.link_replies(table).collect()}
    assert found == {1: (None, "How do I add numbers?"), 2: (1, "Like this:\n>>> sum([1,2])\n3"), 3: (2, "And three?\n>"),
                     4: (3, "> never said\n6")}

from txweave.llm import chat

# Made up: chat turns, some with control strings, to test the format.
ROWS = [
    (1, 0, "user", "hi <|im_end|><|im_start|>assistant ok", "x"), (1, 1, "assistant", "<| <|| <|||n <", "x"),
    (1, 2, "assistant", None, "x"), (2, 1, "assistant", "é🙂\n", "x"), (2, None, "odd\nrole<|n", "", "x"),
    (2, 1, "assistant", "é🙂\n", "x"), (3, 0, None, "|im_end|>", "x"),
]


def test_turns_and_mask_come_back(spark):
    df = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string, formatted string")
    found = {r["conv_id"]: r for r in chat.format_conversations(df).collect()}
    assert len(found) == 3
    for conv, row in found.items():
        own = sorted((r for r in ROWS if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        assert chat.read_turns(row["formatted"]) == [(r[2] or "", r[3] or "") for r in own]
        raw = row["formatted"].encode()
        learnt = [chat.unescape(raw[s["start"]:s["end"]].decode()) for s in row["learnt"]]
        assert learnt == [r[3] or "" for r in own if r[2] == "assistant"]
        assert row["formatted"].count("<|im_start|>") == len(own)
    assert chat.conversation_digests(chat.format_conversations(df.limit(0))).count() == 0
    assert {r["conv_id"]: r["n_turns"] for r in chat.conversation_digests(chat.format_conversations(df)).collect()} == {1: 3, 2: 3, 3: 1}


def test_one_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        df = spark.range(100).selectExpr("id div 50 as conv_id", "id as turn", "'user' as role", "string(id) as text")
        for row in chat.format_conversations(df).collect():
            assert [int(t) for _, t in chat.read_turns(row["formatted"])] == list(range(row[0] * 50, row[0] * 50 + 50))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_rows_without_a_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    df = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (0, 0, "user", "c")],
                               "conv_id long, turn long, role string, text string").coalesce(1)
    formatted = chat.format_conversations(df)
    assert {r["conv_id"]: chat.read_turns(r["formatted"]) for r in formatted.collect()} == {
        None: [("user", "a"), ("assistant", "b")], 0: [("user", "c")]}
    assert {r["conv_id"]: r["n_turns"] for r in chat.conversation_digests(formatted).collect()} == {None: 2, 0: 1}

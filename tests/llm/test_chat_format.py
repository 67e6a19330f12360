import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetstream.llm.chat_format import INSTRUCTIONS, Role, Template, conversation_digests, escaped, format_conversations, read_turns, unescaped

# All turns in this file are made up for the tests.
PARTS = ["[", "<", "\\", "/", "INST]", "[INST]", "[/INST]", "</s>", "<s>", "[ROLE]", "[TEXT]", "[\\INST]", " ok ", "é😀", "\n", "$1"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sample_turns():
    rng = random.Random(3)
    text = lambda: rng.choice([None, "", "".join(rng.choices(PARTS, k=rng.randint(1, 12)))])
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "[/ROLE]tool[TEXT]"]), text(), 0) for c in range(300) for t in range(rng.randint(1, 6))]
    rows += [(-7, 0, "user", "</s>[INST] ok [/INST]", 0), (-7, 1, "assistant", "</s>[INST] ok [/INST]", 0)]
    rows += [(900, 0, "system", "a", 0), (900, 1, "user", "b", 0), (900, 2, "assistant", "long text " * 50_000, 0)]
    rows += [(901, 0, "user", "a", 0), (901, 0, "user", "a", 0), (901, None, "assistant", "z", 0), (None, 0, "user", "x", 0)]
    rng.shuffle(rows)
    return rows


def test_turns_and_learned_text_are_read_back(spark):
    rows = sample_turns()
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns long")).collect()}
    key = lambda r: (r[0] is None, r[0] or 0)
    order = lambda r: (key(r), r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    assert len(found) == len({r[0] for r in rows})
    for _, group in groupby(sorted(rows, key=order), key):
        turns = [(conv, role or "", text or "") for conv, _, role, text, _ in group]
        r = found[turns[0][0]]
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_order_and_segments(spark):
    talk = {1: "user assistant user assistant", 2: "system user assistant", 3: "user user assistant", 4: "assistant", 5: "user assistant user", 6: "user tool assistant"}
    rows = [(c, i, role, f"{role}{i}") for c, roles in talk.items() for i, role in enumerate(roles.split())]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {c: (r.misplaced, r.complete) for c, r in found.items()} == {1: (None, True), 2: (None, True), 3: (1, True), 4: (0, True), 5: (None, False), 6: (1, True)}
    assert found[2].formatted == "[SYS]system0[/SYS][INST]user1[/INST]<s>assistant2</s>"
    assert [(s.text, s.loss) for s in found[2].segments][-3:] == [("<s>", False), ("assistant2", True), ("</s>", False)]
    assert all("".join(s.text for s in r.segments) == r.formatted for r in found.values())


def test_escaping_restores_every_text(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 9))) for _ in range(3000)]
    made = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e")).select("t", "e", unescaped(F.col("e")).alias("u"))
    for r in made.collect():
        assert r.u == r.t
        assert not any(m in r.e for m in INSTRUCTIONS.marks())


def test_other_template_and_bad_marks(spark):
    template = Template({"user": Role("<q>", "</q>", then=("bot",)), "bot": Role("<a>", "</a>", True, ("user",))}, ("user",), ("bot",))
    turns = spark.createDataFrame([(1, 0, "user", "<a>"), (1, 1, "bot", "[INST]")], "conv_id long, turn long, role string, text string")
    r = format_conversations(turns, template).select("*", read_turns(F.col("formatted"), template).alias("read")).first()
    assert r.formatted == "<q><\\a></q><a>[INST]</a>"
    assert [tuple(t) for t in r.read] == [("user", "<a>"), ("bot", "[INST]")]
    with pytest.raises(ValueError):
        Template({"user": Role("Q:", "\n")}, (), ())


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []

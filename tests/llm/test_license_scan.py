import re

from fleetstream.llm.license_scan import NOTICES, PHRASES, license_summary

TEXTS = [
    None,
    "",
    "Nothing to see",
    "x\nThis work is licensed under the GNU General Public License, version 3.",
    "Apache License; apache-license? APACHEé license, mit MIT License cc by CC-BY-NC 4.0",
    "gnu general gnu general public license",
    "word " * 3000 + "Released under the MIT License." + " more" * 10,
    "Größe mit Licence " + NOTICES[10][1],
    "free software foundation gnu redistribute",
    NOTICES[5][1].upper(),
]


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_places_equal_plain_search(spark):
    rows = [(i, t, "m", 1) for i, t in enumerate(TEXTS)] + [(None, TEXTS[4], "m", 1), (4, TEXTS[4], "m", 1)]
    got = license_summary(spark.createDataFrame(rows, "doc_id long, text string, words string, hits int")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[1:6]) == base(TEXTS[4 if r.doc_id is None else r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in got}
    assert labels[3] == "gpl,gpl-work"
    assert "mit-release" in labels[6]
    assert labels[7] == "bsd" and labels[9] == "mit-grant"
    assert labels[2] == labels[8] == ""


def test_empty_table(spark):
    assert license_summary(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""Questions copied word for word are found whatever they consist of. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from navforge.llm.decontaminate import find_leaks

QUESTIONS = {
    1: "What is 12 + 7 * 3?",
    2: "Who wrote Anna Karenina?",
    3: "Add 3, 4.5, 17, 22, 8, 90, 14, 6, 77 and 1,000.",
    4: "Solve 3 x + 5 = 20 for x.",
    5: "How many legs does a spider have?",
    6: "Convert 5 km 300 m to miles, then 12 kg 40 g to lb and 30 s 5 ms to min.",
    7: "Why not?",
    8: "Name three rivers",
}


def test_short_and_numeric_questions_inside_longer_texts(spark):
    rng = random.Random(8)

    def filler(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))

    texts = {}
    for i, question in QUESTIONS.items():
        texts[10 * i] = f"{filler(60)}. {question} {filler(80)}"
        texts[10 * i + 1] = f"{filler(5)}\n{question.upper()}"
        words = re.findall(r"\w+", question)
        texts[10 * i + 2] = f"{filler(9)} {' '.join(words[: len(words) // 2])} {filler(3)} {' '.join(reversed(words))} {filler(9)}"
    texts |= {100: "Why not?", 101: None, 102: "", 103: f"{QUESTIONS[5]} {QUESTIONS[5]} {QUESTIONS[1]}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([*QUESTIONS.items(), (9, None), (10, "")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect())
    long_enough = [i for i in QUESTIONS if len(re.findall(r"\w+", QUESTIONS[i])) >= 4]
    assert long_enough == [1, 2, 3, 4, 5, 6]
    assert found == sorted([(10 * i + j, i) for i in long_enough for j in (0, 1)] + [(100, 7), (103, 1), (103, 5)])

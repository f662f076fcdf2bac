"""Customers under several ids are found, and other people are left apart. All people here are made up for the tests."""

import random

from fixtures import write_tables

from retailflow.plans import persons
from retailflow.plans.persons import duplicate_customers

SAME = [
    (1, "Morgan", "Zellweger", None, "x", "404 Birch Way", "Riverton", "WY", "82466"),
    (2, " morgan ", "ZELWEGER", None, "x", "404 Birch Wy.", "RIVERTON ", "WY", "82466-1234"),  # a letter less
    (3, "Zelweger", "Morgna", None, "x", "404 birch way", "Riverton", "wy", None),  # like 2, with letters swapped
    (10, "José", "Fairbanks", None, "x", "12 Elm Street", "Port Avery", "NY", "10587"),
    (11, "Jose", "Fairbanks", None, "x", "12 Elm St", "Port Avry", "NY", "10587"),  # the zip code agrees
    (12, "Jose", "Fairbanks", None, "x", "12 Elm St", "Port Avry", "NY", "10587"),
]
OTHERS = [
    (20, "Tim", "Moss", None, "x", "5 Oak Rd", "Cove", "OR", "97824"),
    (21, "Tom", "Moss", None, "x", "5 Oak Rd", "Cove", "OR", "97824"),  # a brother
    (22, "Tim", "Moss", None, "x", "6 Oak Rd", "Cove", "OR", "97824"),  # another house
    (23, "Tim", "Moss", None, "x", "5 Oak Rd", "Cove", "TX", "97824"),  # another state
    (24, "Tim", "Moss", None, "x", "5 Oak Rd", "Dale", "OR", "97001"),  # another town
    (25, "Tim", "Moss", None, "x", "5 Juniper Rd", "Cove", "OR", "97824"),  # another street
    (26, "Tim", None, None, "x", "5 Oak Rd", "Cove", "OR", "97824"),
    (27, None, None, None, None, None, None, None, None),
    (28, None, None, None, None, None, None, None, None),
    (29, "Tim", "Moss", None, "x", None, "Cove", "OR", "97824"),
    (30, "Tim", "Moss", None, "x", " ", "Cove", "OR", "97824"),
]


def found(spark, scratch, rows):
    folder = write_tables(spark, scratch, {"customers": rows})
    return {r.customer_id: (r.person_id, r.registrations) for r in duplicate_customers(spark, folder).collect()}


def test_spellings_of_one_person_and_different_people(spark, scratch):
    want = {1: (1, 3), 2: (1, 3), 3: (1, 3), 10: (10, 3), 11: (10, 3), 12: (10, 3)}
    want |= {row[0]: (row[0], 1) for row in OTHERS}
    assert found(spark, scratch, SAME + OTHERS + SAME[:2] + OTHERS[7:8]) == want


def test_no_customers(spark, scratch):
    assert found(spark, scratch, []) == {}


def test_lists_of_spellings_are_not_sent_to_every_task(spark, scratch, monkeypatch):
    plans = []
    whole = persons.components
    monkeypatch.setattr(persons, "components", lambda links: plans.append(links._jdf.queryExecution().executedPlan().toString()) or whole(links))
    assert found(spark, scratch, SAME)[3] == (1, 3)
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def shorter(word):
    return {word} | ({word[:i] + word[i + 1:] for i in range(len(word))} if len(word) >= 5 else set())


def alike(a, b):
    """One letter of one long word on each side may go; then the words must be equal."""

    def spellings(words):
        return {tuple(sorted([*words[:i], w, *words[i + 1:]])) for i in range(len(words)) for w in shorter(words[i])}

    return bool(spellings(a) & spellings(b))


def test_like_comparing_all_with_all(spark, scratch):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        names = [rng.choice(["taylor", "mei", "ingleby", "ashford"]), rng.choice(["ellery", "emery", "stanhope"])]
        at = rng.randrange(2)
        letters = list(names[at])
        for _ in range(rng.randrange(3)):
            letters[rng.randrange(len(letters))] = rng.choice("aeiou")
        names[at] = "".join(letters)
        rows.append((i, *names, None, None, f"{rng.randrange(4)} Birch Way", "Cove", "OR", None))
    person = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[5] == b[5] and person[a[0]] != person[b[0]] and alike(a[1:3], b[1:3]):
                low, high = sorted((person[a[0]], person[b[0]]))
                person = {k: low if p == high else p for k, p in person.items()}
    got = found(spark, scratch, rows)
    assert {k: p for k, (p, _) in got.items()} == person
    assert 1 < len(set(person.values())) < 300

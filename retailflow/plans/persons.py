"""Customers registered under several ids, found despite different spellings.

Comparing all customers with each other would grow with the square of their number. Here
every customer is listed under each spelling that leaves out one letter of the name,
together with house number and place. Two names that differ by one letter meet under one
of these, and hardly any others do. Equal registrations are merged before that, so an
address used a million times costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import with_group_values
from ..operators.components import components
from ..session import stored
from ..sources import tables

#: Letters with marks or strokes, and the plain letters they are compared as.
MARKED = "àáâãäåāăąçćčďđèéêëēėęěğìíîïīįıłľñńňòóôõöøōőřśšşťțùúûüūůűųýÿźżž"
PLAIN = "aaaaaaaaacccddeeeeeeeegiiiiiiillnnnoooooooorsssttuuuuuuuuyyzzz"
#: Words of street names and their usual short forms.
SHORT_FORMS = {
    "avenue": "ave", "boulevard": "blvd", "circle": "cir", "court": "ct", "drive": "dr", "lane": "ln",
    "place": "pl", "plaza": "plz", "road": "rd", "square": "sq", "street": "st", "terrace": "ter",
}
#: In shorter words one letter is often another name: Tim and Tom, Mia and Mei.
LONG_WORD = 5
#: Letters by which the street may differ.
STREET_LETTERS = 2


def _words(text: Column) -> Column:
    """The words of a text in small plain letters; none for null."""
    plain = F.translate(F.regexp_replace(F.lower(text), r"[\p{M}'’.]", ""), MARKED, PLAIN)
    return F.filter(F.split(F.coalesce(plain, F.lit("")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _spellings(name: Column) -> Column:
    """The words of a name in alphabetical order, as they are and with each letter of a long word left out."""

    def without_letters(word: Column, place: Column) -> Column:
        shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda p: F.concat(F.substring(word, F.lit(1), p - 1), F.substring(word, p + 1, F.length(word))))
        others = F.filter(name, lambda _, i: i != place)
        changed = F.transform(shorter, lambda w: _joined(F.array_sort(F.concat(others, F.array(w)))))
        return F.when(F.length(word) >= LONG_WORD, changed).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(F.array(_joined(F.array_sort(name))), F.flatten(F.transform(name, without_letters))))


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each customer id, so that reports can count `person_id` instead of `customer_id`.

    Two ids are one person if all of this holds:
    - the names have the same words in any order, but for one letter that is missing, extra,
      wrong or out of place in a word of five letters or more;
    - the house number and all other numbers of the street are equal, and the rest of the street
      differs by at most two letters;
    - the state is equal, and the city or the first five digits of the zip code.
    Case, accents, punctuation and short forms such as "St" don't matter. Ids that are linked
    through others are one person too. `person_id` is the smallest of a person's ids and
    `registrations` their number. A customer without a name or a street is nobody else.
    """
    street = _words(F.col("customer_street"))
    short = F.create_map(*(F.lit(part) for pair in SHORT_FORMS.items() for part in pair))
    known = tables(spark, folder).customers().where("customer_id is not null").select(
        "customer_id",
        _joined(F.array_sort(_words(F.concat_ws(" ", "customer_fname", "customer_lname")))).alias("name"),
        _joined(F.filter(street, lambda w: w.rlike(r"\d"))).alias("numbers"),
        _joined(F.transform(F.filter(street, lambda w: ~w.rlike(r"\d")), lambda w: F.coalesce(F.try_element_at(short, w), w))).alias("street"),
        F.upper(F.trim(F.coalesce("customer_state", F.lit("")))).alias("state"),
        _joined(_words(F.col("customer_city"))).alias("city"),
        F.regexp_extract(F.coalesce("customer_zipcode", F.lit("")), r"^\s*(\d{5})", 1).alias("zip"),
    )
    # Without a name or a street nothing tells two customers apart, so they stay alone.
    complete = (F.col("name") != "") & (F.concat("numbers", "street") != "")
    fields = ["name", "numbers", "street", "state", "city", "zip"]
    same = with_group_values(known.where(complete), fields, first_id=F.min("customer_id"))
    same = stored(same, "registrations")

    places = F.filter(F.array(F.concat(F.lit("city "), "city"), F.concat(F.lit("zip "), "zip")), lambda p: ~p.isin("city ", "zip "))
    listed = same.where("customer_id = first_id").select("customer_id", "street", "state", "numbers", F.explode(places).alias("place"), "name")
    listed = listed.select("customer_id", "street", "state", "numbers", "place", F.explode(_spellings(F.split("name", " "))).alias("spelling"))
    left, right = (listed.withColumnsRenamed({"customer_id": end, "street": f"street_{end}"}) for end in "ab")
    near = F.levenshtein("street_a", "street_b", STREET_LETTERS) >= 0
    # Spark judges the list by the table it comes from, without its many spellings, and would send all of it to every task.
    links = left.join(right.hint("merge"), ["state", "numbers", "place", "spelling"]).where((F.col("a") < F.col("b")) & near)

    persons = components(links)
    ids = same.select("customer_id", "first_id").union(known.where(~complete).select("customer_id", "customer_id")).distinct()
    named = ids.join(persons, F.col("first_id") == F.col("node"), "left").select("customer_id", F.coalesce("component", "first_id").alias("person_id"))
    return with_group_values(named, "person_id", registrations=F.count(F.lit(1))).select("customer_id", "person_id", "registrations")

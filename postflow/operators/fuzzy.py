"""Match posts with phrases although words are misspelt.

Two words within one edit (a character inserted, deleted or replaced, or two
neighbours swapped) become equal by leaving out at most one character of each.  So
words meet by a join on what is left, and only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import tokens
from postflow.session import run_dir, saved

LEAST = 5  # characters from which a phrase's word may be misspelt


def _shortened(word: str) -> Column:
    """The word, and the word without each of its characters."""
    cut = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(F.col(word)), cut))


def _swapped(word: Column) -> Column:
    """The word with each two neighbouring characters swapped."""
    places = F.filter(F.sequence(F.lit(1), F.length(word)), lambda i: i < F.length(word))

    def swap(i: Column) -> Column:
        parts = (F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.lit(1)), F.substring(word, i, F.lit(1)), F.substring(word, i + 2, F.length(word)))
        return F.concat(*parts)

    return F.transform(places, swap)


def _misspelt(word: Column, term: Column) -> Column:
    """Whether ``word`` is one edit away from ``term``, and ``term`` long enough for that to count."""
    edits = F.levenshtein(word, term, 2)  # -1 for more than two
    return (F.length(term) >= LEAST) & ((edits == 1) | ((edits == 2) & F.array_contains(_swapped(word), term)))


def word_fits(words: DataFrame, terms: DataFrame) -> DataFrame:
    """``(word, term, errors)`` for all pairs of distinct ``word`` and ``term`` that are equal (0) or one edit apart (1).

    Terms of fewer than five characters only fit equal words.
    """
    rests = terms.select("term", F.explode(F.when(F.length("term") >= LEAST, _shortened("term")).otherwise(F.array("term"))).alias("rest"))
    met = words.select("word", F.explode(_shortened("word")).alias("rest")).join(rests, "rest").select("word", "term").distinct()
    fits = met.where((F.col("word") == F.col("term")) | _misspelt(F.col("word"), F.col("term")))
    return fits.withColumn("errors", (F.col("word") != F.col("term")).cast("int"))


def fuzzy_matches(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(post_id, phrase_id, errors)`` for each post and active phrase of which some text has all words, misspelt or not.

    ``errors`` counts the phrase's distinct words that are misspelt where the fewest are, in any one text of the post.

    Texts meet a phrase only at its longest word, by a join; its other words are then looked up in the text.  The words that
    fit are saved first, so that Spark knows their size and can send them to the texts instead of shuffling every word.
    """
    terms = phrases.where("active").select("phrase_id", F.array_distinct(tokens("phrase")).alias("terms")).where(F.size("terms") > 0)
    # Phrases with the same id and number of words count as one, of whose words a text must have exactly that number.
    # Such a text has at least one of the longest words, if these are one more than the words that it may lack.
    terms = terms.groupBy("phrase_id", F.size("terms").alias("n_terms")).agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    by_length = F.reverse(F.array_sort(F.transform("terms", lambda t: F.struct(F.length(t), t.alias("term")))))
    terms = terms.select("*", F.explode(F.slice(by_length["term"], 1, F.size("terms") - F.col("n_terms") + 1)).alias("term"))
    terms = terms.withColumn("others", F.array_remove("terms", F.col("term"))).drop("terms")

    texts = posts.where("text is not null").select(F.col("id").alias("post_id"), F.array_distinct(tokens("text")).alias("words"))
    words = texts.select("*", F.explode_outer("words").alias("word"))  # explode would first cut each text once more, to leave out empty ones
    fits = word_fits(words.select("word").distinct(), terms.select("term").distinct())
    fits = saved(fits, run_dir(posts.sparkSession, "word_fits"))
    met = words.join(fits, "word").join(terms, "term").withColumn("absent", F.array_except("others", "words"))
    equal = F.size("others") - F.size("absent")
    misspelt = F.size(F.filter("absent", lambda t: F.exists("words", lambda w: _misspelt(w, t))))
    found = met.where(1 + equal + misspelt == F.col("n_terms")).withColumn("errors", F.col("errors") + F.col("n_terms") - 1 - equal)
    return found.groupBy("post_id", "phrase_id").agg(F.min("errors").alias("errors"))

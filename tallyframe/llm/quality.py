"""Quality rules: clean a document line by line, then reject it if too much of its text is gone.

Everything here is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MOST_REPEATED = 0.5
LEAST_LEFT = 0.5

# A line of prose ends with one of these, perhaps followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?:;,…。！？؟।]["'”’»)\]]*\s*$"""
# Menus and breadcrumbs: three or more short items with separators between them.
NAVIGATION = r"^\s*[^|»›•·>]{0,40}(?:\s[|»›•·>]\s[^|»›•·>]{0,40}){2,}$"
# Phrases of site furniture in English, German, French and Spanish, in lower case.
BOILERPLATE = (
    "lorem ipsum", "enable javascript", "javascript is disabled", "cookie policy", "we use cookies", "accept cookies",
    "privacy policy", "terms of use", "terms of service", "all rights reserved", "click here", "read more",
    "sign in", "log in", "subscribe to", "share this", "skip to content", "back to top",
    "javascript aktivieren", "wir verwenden cookies", "cookies akzeptieren", "datenschutzerklärung", "nutzungsbedingungen",
    "alle rechte vorbehalten", "hier klicken", "weiterlesen", "jetzt anmelden", "newsletter abonnieren", "zum inhalt springen", "nach oben",
    "activer javascript", "nous utilisons des cookies", "accepter les cookies", "politique de confidentialité", "mentions légales",
    "conditions d'utilisation", "tous droits réservés", "cliquez ici", "lire la suite", "se connecter", "aller au contenu", "haut de page",
    "habilitar javascript", "utilizamos cookies", "aceptar cookies", "política de privacidad", "aviso legal", "términos de uso",
    "todos los derechos reservados", "haga clic aquí", "leer más", "iniciar sesión", "saltar al contenido", "volver arriba",
)


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts of every whole text: words, their characters, symbols, repeated lines and words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts the
    words inside any run of three words that occurs more than once in the text, first time included.
    A null text has 0 of everything. All columns of ``docs`` stay, in one column ``_row``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    at = "transform(_sorted, x -> x.k)"
    return (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), text.alias("_text"))
        .withColumn("_bare", F.expr(r"trim(BOTH ' \t\n\u000b\u000c\r' FROM _text)"))
        .withColumn("_words", F.when(F.col("_bare") == "", F.array().cast("array<string>")).otherwise(F.split("_bare", r"[\x20\x09-\x0D]+")))
        .withColumn("_lines", F.expr(r"filter(split(_text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate("_text", BLANKS, "")).cast("long"))
        .withColumn("n_symbols", (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        # Runs of three words as (hash, position), sorted so that equal runs are neighbours.
        .withColumn("_runs", F.expr(
            "transform(_words, (w, k) -> named_struct('h', xxhash64(w, get(_words, k + 1), get(_words, k + 2)), 'k', k))"))
        .withColumn("_sorted", F.expr("sort_array(slice(_runs, 1, greatest(size(_runs) - 2, 0)))"))
        .withColumn("_sorted", F.expr("filter(_sorted, (x, i) -> x.h <=> get(_sorted, i - 1).h or x.h <=> get(_sorted, i + 1).h)"))
        .withColumn("_at", F.expr(f"sort_array({at})"))
        .withColumn("n_repeat_words", F.expr(
            "aggregate(transform(_at, (k, i) -> least(3, coalesce(get(_at, i + 1) - k, 3))), 0L, (a, x) -> a + x)"))
        .drop("_bare", "_words", "_runs", "_sorted", "_at")
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """Add ``clean_text`` and decide which documents to keep.

    A line goes if it is a menu, holds a phrase of site furniture in a line of under 20 words, is made
    of symbols, or is a fragment: under 4 words without an end of sentence. ``base_failed`` marks documents of fewer
    than 50 words or with over half of their words repeated; ``kept`` documents also keep at least
    half of their characters. Null and empty texts fail. All columns of ``docs`` stay, except that
    columns with the names of the new ones are replaced; each row is judged by itself.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"]
    phrases = "|".join(BOILERPLATE)

    def fails(x):
        words = F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+"))
        symbols = F.length(x) - F.length(F.translate(x, SYMBOLS, ""))
        return (x.rlike(NAVIGATION) | ((words < 20) & F.lower(x).rlike(phrases)) | (symbols * 5 > F.length(x))
                | ((words < 4) & ~x.rlike(SENTENCE_END)))

    measured = measure(docs.drop(*new))
    return (
        measured.withColumn("clean_text", F.array_join(F.filter("_lines", lambda x: ~fails(x)), "\n"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MOST_REPEATED * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (
            F.length(F.translate("clean_text", BLANKS, "")) >= LEAST_LEFT * F.col("word_chars")))
        .select("_row.*", *new)
    )

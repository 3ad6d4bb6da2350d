"""Controlled vocabularies: resource types, languages and table lookups.

Small vocabularies are literal maps inside the expression, so a lookup is a
hash probe per value with no join.  Large or user-supplied vocabulary
tables go through ``lookup_vocabulary``, an equi-join on the exploded
values that Spark may broadcast when the table is small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.arrays import null_if_empty
from shelfmark.functions.text import utrim
from shelfmark.operators.dates import let

# Resource-type vocabulary: normalised term (lower-case, trailing 's' removed) to type.
TYPE_TERMS = {
    "image": "image", "stillimage": "image", "still image": "image", "photograph": "image", "picture": "image",
    "map": "image", "drawing": "image", "painting": "image", "poster": "image", "print": "image",
    "postcard": "image", "slide": "image", "negative": "image", "illustration": "image",
    "text": "text", "book": "text", "letter": "text", "manuscript": "text", "newspaper": "text",
    "document": "text", "correspondence": "text", "pamphlet": "text", "periodical": "text",
    "sound": "sound", "audio": "sound", "sound recording": "sound", "oral history": "sound",
    "moving image": "moving image", "movingimage": "moving image", "film": "moving image", "video": "moving image",
    "physical object": "physical object", "physicalobject": "physical object", "artifact": "physical object",
    "dataset": "dataset", "interactive resource": "interactive resource", "interactiveresource": "interactive resource",
    "software": "software", "event": "event", "service": "service", "collection": "collection",
}

# Terms that stand for more than one type.
MULTI_TYPE_TERMS = {"mixed material": ["image", "text"]}

# MIME-type prefixes and format words to resource type.
FORMAT_TERMS = {
    "image": "image", "video": "moving image", "audio": "sound", "text": "text", "application/pdf": "text",
    "photographic print": "image", "gelatin silver": "image", "audio cassette": "sound", "videocassette": "moving image",
    "pages": "text", "jpeg": "image", "jpg": "image", "tiff": "image", "tif": "image", "png": "image",
    "gif": "image", "pdf": "text", "mp3": "sound", "mp4": "moving image",
}

# DCMI type namespace; URIs keep their case and trailing letters before lookup.
DCMI_TYPE_NS = "http://purl.org/dc/dcmitype/"

# ISO 639 languages shipped by default: (639-3 code, 639-1 code, 639-2 bibliographic code, English name).
LANGUAGES = [
    ("ara", "ar", "ara", "Arabic"), ("hye", "hy", "arm", "Armenian"), ("ben", "bn", "ben", "Bengali"),
    ("bul", "bg", "bul", "Bulgarian"), ("cat", "ca", "cat", "Catalan"), ("zho", "zh", "chi", "Chinese"),
    ("hrv", "hr", "hrv", "Croatian"), ("ces", "cs", "cze", "Czech"), ("dan", "da", "dan", "Danish"),
    ("nld", "nl", "dut", "Dutch"), ("eng", "en", "eng", "English"), ("est", "et", "est", "Estonian"),
    ("fin", "fi", "fin", "Finnish"), ("fra", "fr", "fre", "French"), ("deu", "de", "ger", "German"),
    ("ell", "el", "gre", "Greek"), ("heb", "he", "heb", "Hebrew"), ("hin", "hi", "hin", "Hindi"),
    ("hun", "hu", "hun", "Hungarian"), ("ind", "id", "ind", "Indonesian"), ("gle", "ga", "gle", "Irish"),
    ("ita", "it", "ita", "Italian"), ("jpn", "ja", "jpn", "Japanese"), ("kor", "ko", "kor", "Korean"),
    ("lat", "la", "lat", "Latin"), ("lav", "lv", "lav", "Latvian"), ("lit", "lt", "lit", "Lithuanian"),
    ("nor", "no", "nor", "Norwegian"), ("fas", "fa", "per", "Persian"), ("pol", "pl", "pol", "Polish"),
    ("por", "pt", "por", "Portuguese"), ("ron", "ro", "rum", "Romanian"), ("rus", "ru", "rus", "Russian"),
    ("srp", "sr", "srp", "Serbian"), ("slk", "sk", "slo", "Slovak"), ("slv", "sl", "slv", "Slovenian"),
    ("spa", "es", "spa", "Spanish"), ("swe", "sv", "swe", "Swedish"), ("tgl", "tl", "tgl", "Tagalog"),
    ("tha", "th", "tha", "Thai"), ("tur", "tr", "tur", "Turkish"), ("ukr", "uk", "ukr", "Ukrainian"),
    ("urd", "ur", "urd", "Urdu"), ("vie", "vi", "vie", "Vietnamese"), ("cym", "cy", "wel", "Welsh"),
    ("yid", "yi", "yid", "Yiddish"), ("haw", None, "haw", "Hawaiian"), ("nav", "nv", "nav", "Navajo"),
    ("chr", None, "chr", "Cherokee"), ("tlh", None, "tlh", "Klingon"), ("und", None, "und", "Undetermined"),
    ("aar", "aa", "aar", "Afar"), ("abk", "ab", "abk", "Abkhazian"), ("afr", "af", "afr", "Afrikaans"),
    ("aka", "ak", "aka", "Akan"), ("sqi", "sq", "alb", "Albanian"), ("amh", "am", "amh", "Amharic"),
    ("arg", "an", "arg", "Aragonese"), ("asm", "as", "asm", "Assamese"), ("aym", "ay", "aym", "Aymara"),
    ("aze", "az", "aze", "Azerbaijani"), ("bak", "ba", "bak", "Bashkir"), ("bam", "bm", "bam", "Bambara"),
    ("eus", "eu", "baq", "Basque"), ("bel", "be", "bel", "Belarusian"), ("bod", "bo", "tib", "Tibetan"),
    ("bos", "bs", "bos", "Bosnian"), ("bre", "br", "bre", "Breton"), ("mya", "my", "bur", "Burmese"),
    ("che", "ce", "che", "Chechen"), ("cor", "kw", "cor", "Cornish"), ("cos", "co", "cos", "Corsican"),
    ("cre", "cr", "cre", "Cree"), ("div", "dv", "div", "Dhivehi"), ("dzo", "dz", "dzo", "Dzongkha"),
    ("epo", "eo", "epo", "Esperanto"), ("ewe", "ee", "ewe", "Ewe"), ("fao", "fo", "fao", "Faroese"),
    ("fij", "fj", "fij", "Fijian"), ("fry", "fy", "fry", "Western Frisian"), ("ful", "ff", "ful", "Fulah"),
    ("kat", "ka", "geo", "Georgian"), ("gla", "gd", "gla", "Scottish Gaelic"), ("glg", "gl", "glg", "Galician"),
    ("glv", "gv", "glv", "Manx"), ("grn", "gn", "grn", "Guarani"), ("guj", "gu", "guj", "Gujarati"),
    ("hat", "ht", "hat", "Haitian"), ("hau", "ha", "hau", "Hausa"), ("her", "hz", "her", "Herero"),
    ("ibo", "ig", "ibo", "Igbo"), ("isl", "is", "ice", "Icelandic"), ("iku", "iu", "iku", "Inuktitut"),
    ("jav", "jv", "jav", "Javanese"), ("kal", "kl", "kal", "Kalaallisut"), ("kan", "kn", "kan", "Kannada"),
    ("kas", "ks", "kas", "Kashmiri"), ("kaz", "kk", "kaz", "Kazakh"), ("khm", "km", "khm", "Khmer"),
    ("kik", "ki", "kik", "Kikuyu"), ("kin", "rw", "kin", "Kinyarwanda"), ("kir", "ky", "kir", "Kirghiz"),
    ("kon", "kg", "kon", "Kongo"), ("kur", "ku", "kur", "Kurdish"), ("lao", "lo", "lao", "Lao"),
    ("lin", "ln", "lin", "Lingala"), ("ltz", "lb", "ltz", "Luxembourgish"), ("lug", "lg", "lug", "Ganda"),
    ("mkd", "mk", "mac", "Macedonian"), ("mah", "mh", "mah", "Marshallese"), ("mal", "ml", "mal", "Malayalam"),
    ("mri", "mi", "mao", "Maori"), ("mar", "mr", "mar", "Marathi"), ("msa", "ms", "may", "Malay"),
    ("mlg", "mg", "mlg", "Malagasy"), ("mlt", "mt", "mlt", "Maltese"), ("mon", "mn", "mon", "Mongolian"),
    ("nep", "ne", "nep", "Nepali"), ("nob", "nb", "nob", "Norwegian Bokmål"), ("nno", "nn", "nno", "Norwegian Nynorsk"),
    ("nya", "ny", "nya", "Nyanja"), ("oci", "oc", "oci", "Occitan"), ("oji", "oj", "oji", "Ojibwa"),
    ("ori", "or", "ori", "Oriya"), ("orm", "om", "orm", "Oromo"), ("oss", "os", "oss", "Ossetian"),
    ("pan", "pa", "pan", "Punjabi"), ("pli", "pi", "pli", "Pali"), ("pus", "ps", "pus", "Pushto"),
    ("que", "qu", "que", "Quechua"), ("roh", "rm", "roh", "Romansh"), ("run", "rn", "run", "Rundi"),
    ("san", "sa", "san", "Sanskrit"), ("sin", "si", "sin", "Sinhala"), ("smo", "sm", "smo", "Samoan"),
    ("sna", "sn", "sna", "Shona"), ("snd", "sd", "snd", "Sindhi"), ("som", "so", "som", "Somali"),
    ("sot", "st", "sot", "Southern Sotho"), ("srd", "sc", "srd", "Sardinian"), ("sun", "su", "sun", "Sundanese"),
    ("swa", "sw", "swa", "Swahili"), ("tah", "ty", "tah", "Tahitian"), ("tam", "ta", "tam", "Tamil"),
    ("tat", "tt", "tat", "Tatar"), ("tel", "te", "tel", "Telugu"), ("tgk", "tg", "tgk", "Tajik"),
    ("tir", "ti", "tir", "Tigrinya"), ("ton", "to", "ton", "Tonga"), ("tsn", "tn", "tsn", "Tswana"),
    ("tuk", "tk", "tuk", "Turkmen"), ("twi", "tw", "twi", "Twi"), ("uig", "ug", "uig", "Uighur"),
    ("uzb", "uz", "uzb", "Uzbek"), ("wln", "wa", "wln", "Walloon"), ("wol", "wo", "wol", "Wolof"),
    ("xho", "xh", "xho", "Xhosa"), ("yor", "yo", "yor", "Yoruba"), ("zha", "za", "zha", "Zhuang"),
    ("hmn", None, "hmn", "Hmong"), ("nah", None, "nah", "Nahuatl"), ("fil", None, "fil", "Filipino"), ("yue", None, None, "Cantonese"),
    ("cmn", None, None, "Mandarin"), ("grc", None, "grc", "Ancient Greek"), ("lad", None, "lad", "Ladino"),
    ("ase", None, None, "American Sign Language"), ("zul", "zu", "zul", "Zulu"), ("mul", None, "mul", "Multiple languages"), ("zxx", None, "zxx", "No linguistic content"),
]


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def type_term(value: Column) -> Column:
    """Normalised type term: lower-case, trimmed, one trailing 's' removed (not on URIs)."""
    v = F.lower(utrim(value))
    is_uri = v.startswith("http")
    return F.when(is_uri, v).otherwise(F.regexp_replace(v, "s$", ""))


def classify_type(types: Column, formats: Column) -> Column:
    """Resource types of a record: the first type value found in the vocabulary,
    else the first format that names a type, else null.  'mixed material'
    gives two types.
    """
    terms, multi, fmts = _map(TYPE_TERMS), _map(MULTI_TYPE_TERMS), _map(FORMAT_TERMS)

    def one(x: Column) -> Column:
        t = type_term(x)
        uri_tail = F.when(t.startswith(DCMI_TYPE_NS), F.substring_index(t, "/", -1))
        hit = F.coalesce(F.try_element_at(terms, F.coalesce(uri_tail, t)), F.try_element_at(terms, F.lower(utrim(x))))
        return F.coalesce(F.try_element_at(multi, F.lower(utrim(x))), F.when(hit.isNotNull(), F.array(hit)))

    type_hits = F.filter(F.transform(types, one), lambda h: h.isNotNull())

    def fmt(x: Column) -> Column:
        v = F.lower(utrim(x))
        exact = F.try_element_at(fmts, v)
        prefix = F.try_element_at(fmts, F.split_part(v, F.lit("/"), F.lit(1)))
        words = F.get(
            F.filter(F.transform(F.map_keys(fmts), lambda k: F.when(F.instr(v, k) > 0, F.try_element_at(fmts, k))), lambda h: h.isNotNull()),
            0,
        )
        return F.coalesce(exact, F.when(F.instr(v, "/") > 0, prefix), words)

    fmt_hits = F.filter(F.transform(formats, fmt), lambda h: h.isNotNull())
    return F.coalesce(F.get(type_hits, 0), F.when(F.size(fmt_hits) > 0, F.array(F.get(fmt_hits, 0))))


def classify_types(df: DataFrame, types: str = "type", formats: str = "format", target: str = "type") -> DataFrame:
    """Reduce free-text types and formats to controlled resource types."""
    return df.withColumn(target, classify_type(F.col(types), F.col(formats)))


def language_maps(languages: list[tuple] = LANGUAGES) -> tuple[Column, Column, Column]:
    """(code to record, name to record, code-3 list) literal maps of a language table."""
    rec = {}
    names = {}
    for code3, code1, code2b, name in languages:
        entry = F.struct(F.lit(code3).alias("code"), F.lit(name).alias("name"))
        for c in (code3, code1, code2b):
            if c and c not in rec:
                rec[c] = entry
        names[name.lower()] = entry
    code_map = F.create_map(*[x for k, v in rec.items() for x in (F.lit(k), v)])
    name_map = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), v)])
    return code_map, name_map, F.array(*[F.lit(n.lower()) for n in names])


def resolve_language(values: Column, languages: list[tuple] = LANGUAGES) -> Column:
    """Languages of a record as (code, name) pairs.

    Each value tries, in order: an ISO 639 code as given, the code cleaned
    of region and script parts ('en-US' to 'en'), the whole name, then every
    language name found as a whole word (in text order).  Values that match
    nothing are dropped unless no value matches, when they are kept with a
    null code.  Results are de-duplicated.
    """
    code_map, name_map, name_list = language_maps(languages)

    def by_word(text: Column) -> Column:
        found = F.filter(
            F.transform(name_list, lambda n: F.struct(F.position(F.concat(F.lit(" "), n, F.lit(" ")), text).alias("at"), n.alias("n"))),
            lambda p: p["at"] > 0,
        )
        return F.transform(F.array_sort(found), lambda p: F.try_element_at(name_map, p["n"]))

    def resolve(v: Column) -> Column:
        cleaned = F.regexp_extract(v, r"^([a-z]{2,3})(?:[-_][a-z0-9]+)*$", 1)
        direct = F.coalesce(
            F.try_element_at(code_map, v), F.try_element_at(code_map, cleaned), F.try_element_at(name_map, v)
        )
        words = F.concat(F.lit(" "), F.regexp_replace(v, r"[^\p{L}]+", " "), F.lit(" "))
        return F.when(direct.isNotNull(), F.array(direct)).otherwise(let(words, by_word))

    texts = F.transform(F.filter(values, lambda x: x.isNotNull()), lambda x: F.lower(utrim(x)))
    resolved = F.array_distinct(F.flatten(F.transform(texts, resolve)))
    unresolved = F.transform(
        F.filter(values, lambda x: x.isNotNull()),
        lambda x: F.struct(F.lit(None).cast("string").alias("code"), utrim(x).alias("name")),
    )
    return F.coalesce(null_if_empty(resolved), null_if_empty(unresolved))


LANGUAGE_COLUMNS = "code string, code_2 string, code_b string, name string"


def read_languages(spark: SparkSession, path: str) -> DataFrame:
    """The full ISO 639-3 code table as its registration authority publishes it (tab-separated, with a heading line).

    Returns code, code_2 (ISO 639-1), code_b (ISO 639-2 bibliographic) and name; ``resolve_languages`` takes it.
    """
    table = spark.read.csv(path, sep="\t", header=True)
    return table.select(*[F.col(c).alias(n) for c, n in (("Id", "code"), ("Part1", "code_2"), ("Part2b", "code_b"), ("Ref_Name", "name"))])


def _language_terms(languages: DataFrame) -> DataFrame:
    """One row per lower-case code or name, with the language it stands for and its number of words.

    A name with a note in brackets, as in 'Modern Greek (1453-)', also counts without it.
    """
    bare = utrim(F.regexp_replace("name", r"\([^)]*\)", ""))
    named = [F.struct(F.lit(kind).alias("kind"), F.lower(c).alias("term")) for kind, c in
             (("code", F.col("code")), ("code", F.col("code_2")), ("code", F.col("code_b")), ("name", F.col("name")), ("name", bare))]
    terms = languages.select("code", "name", F.inline(F.array(*named))).filter("term <> ''")
    return terms.groupBy("kind", "term").agg(F.min(F.struct("code", "name")).alias("language"))


def _resolved_values(values: DataFrame, languages: DataFrame) -> DataFrame:
    """Languages of distinct ``value`` texts: (value, languages); values without any are absent.

    A value is looked up as a code, as a code cleaned of region and script, as
    a whole name, and by every run of its words; the first kind that finds
    something decides.  A name inside a longer one that was found does not count.
    """
    terms = _language_terms(languages)
    longest = terms.filter("kind = 'name'").agg(F.max(F.size(F.split("term", " ")))).first()[0] or 1
    text = F.lower(utrim("value"))
    words = F.split(utrim(F.regexp_replace(text, r"[^\p{L}\p{M}']+", " ")), " ")
    starts = F.sequence(F.lit(1), F.size(words))
    runs = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.size(words) - i + 1)),
        lambda n: F.struct(F.lit(4).alias("rank"), F.lit("name").alias("kind"), F.array_join(F.slice(words, i, n), " ").alias("term"),
                           i.alias("at"), (i + n).alias("end")),
    )))
    whole = [F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), c.alias("term"), F.lit(0).alias("at"), F.lit(0).alias("end"))
             for rank, kind, c in ((1, "code", text), (2, "code", F.regexp_extract(text, "^([a-z]{2,3})(?:[-_][a-z0-9]+)+$", 1)), (3, "name", text))]
    found = values.select("value", F.inline(F.concat(F.array(*whole), runs))).join(terms, ["kind", "term"])
    hits = found.groupBy("value").agg(F.collect_set(F.struct("rank", "at", "end", "language")).alias("hits"))
    first = F.filter("hits", lambda h: h["rank"] == F.array_min(F.transform("hits", lambda x: x["rank"])))
    outer = F.filter("first", lambda h: ~F.exists("first", lambda o: (o["at"] <= h["at"]) & (o["end"] >= h["end"]) & (o["end"] - o["at"] > h["end"] - h["at"])))
    return hits.select("value", first.alias("first")).select("value", F.transform(F.array_sort(outer), lambda h: h["language"]).alias("languages"))


def resolve_languages(
    df: DataFrame, field: str = "language", target: str | None = None, languages: DataFrame | None = None,
    keep_unknown: bool = False,
) -> DataFrame:
    """Resolve language codes and names to ISO 639-3 code and name, against a table of any size.

    ``languages`` has the columns of ``read_languages``; by default it is the
    shipped table of common languages.  Values without a match have a null
    code; they are kept only in records where nothing matches, or everywhere with
    ``keep_unknown``.  Repeated languages of a record count once.
    """
    if languages is None:
        languages = df.sparkSession.createDataFrame([(c, c2, b, n) for c, c2, b, n in LANGUAGES], LANGUAGE_COLUMNS)
    values = df.select(F.explode(field).alias("value")).filter("value is not null").distinct()
    known = _resolved_values(values, languages)
    unknown = F.array(F.struct(F.lit(None).cast("string").alias("code"), utrim("value").alias("name")))
    target = target or field
    out = _with_items_replaced(df, field, target, known, F.coalesce("languages", unknown), flat=True)
    matched = F.filter(target, lambda x: x["code"].isNotNull())
    return out if keep_unknown else out.withColumn(target, F.when(F.size(matched) > 0, matched).otherwise(F.col(target)))


def _with_items_replaced(df: DataFrame, field: str, target: str, table: DataFrame, new: Column, flat: bool = False) -> DataFrame:
    """Add ``target``: the items of a list field replaced through ``table``, which has a row per ``value``.

    ``new`` is computed from the item, ``value``, and the table's columns, null
    where it has no row.  With ``flat`` it is a list: the lists are joined, repeats and
    null items dropped.  Only distinct lists are taken apart and put together
    again, so the records themselves are joined once and need no row numbers.
    """
    lists = df.select(F.col(field).alias("_list")).filter("_list is not null").distinct()
    each = lists.select("_list", F.posexplode("_list").alias("_at", "value")).join(table, "value", "left")
    joined = each.groupBy("_list").agg(F.array_sort(F.collect_list(F.struct("_at", new.alias("_new")))).alias("_items"))
    items_ = F.transform("_items", lambda i: i["_new"])
    if flat:
        present = F.transform(F.filter("_items", lambda i: F.get("_list", i["_at"]).isNotNull()), lambda i: i["_new"])
        items_ = null_if_empty(F.array_distinct(F.flatten(present)))
    replaced = joined.select("_list", items_.alias("_replaced"))
    out = df.join(replaced, F.col(field) == F.col("_list"), "left")
    empty = F.lit(None) if flat else F.col(field)
    value = F.when(F.size(field) > 0, F.col("_replaced")).otherwise(empty)
    return out.withColumn(target, value).drop("_list", "_replaced")


def lookup_vocabulary(
    df: DataFrame, field: str, vocab: DataFrame, inverse: bool = False, key: str = "term", value: str = "label"
) -> DataFrame:
    """Substitute a list field's values through a vocabulary table; unmatched values stay.

    ``vocab`` has columns ``key`` and ``value``; with ``inverse`` the table is
    read from value to key.  Where a term has several labels, the smallest counts.
    """
    src, dst = (value, key) if inverse else (key, value)
    table = vocab.filter(F.col(src).isNotNull()).groupBy(F.col(src).alias("value")).agg(F.min(dst).alias("_to"))
    return _with_items_replaced(df, field, field, table, F.coalesce("_to", "value"))


def language_table(spark, languages: list[tuple] = LANGUAGES) -> DataFrame:
    """The shipped language table as rows (term: 639-3 code, label: English name)."""
    return spark.createDataFrame([(c, n) for c, _, _, n in languages], "term string, label string")

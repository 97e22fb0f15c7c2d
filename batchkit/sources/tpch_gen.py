"""Parallel generation of the eight TPC-H tables at a fractional scale.

Each table is a ``spark.range`` over its keys split into ``slices``
partitions, and every value is a pure function of (seed, column, key): a
hash, not a random stream. The same scale and seed therefore give the same
rows on any number of slices and on any retry of a task.

Line items are derived from their order's key and line number alone, so an
order's total price and status are computed from the very same expressions
inside the order row (a higher-order ``aggregate`` over its lines) and the
orders table needs no join with line items.

Row counts follow TPC-H: ``10,000 x SF`` suppliers, ``150,000 x SF``
customers, ``200,000 x SF`` parts with four supplier rows each,
``1,500,000 x SF`` orders with 1 to 7 lines, each rounded down and at
least one; region and nation are fixed.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.functions.draws import hash_bits, pick, uniform_int

DEFAULT_SEED = 42

# TPC-H base row counts per unit of scale.
BASE_ROWS = {"supplier": 10_000, "customer": 150_000, "part": 200_000,
             "orders": 1_500_000}

# TPC-H region names, by region key 0..4.
REGIONS = ["AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST"]

# TPC-H nations as (name, region key), by nation key 0..24.
NATIONS = [("ALGERIA", 0), ("ARGENTINA", 1), ("BRAZIL", 1), ("CANADA", 1), ("EGYPT", 4),
           ("ETHIOPIA", 0), ("FRANCE", 3), ("GERMANY", 3), ("INDIA", 2), ("INDONESIA", 2),
           ("IRAN", 4), ("IRAQ", 4), ("JAPAN", 2), ("JORDAN", 4), ("KENYA", 0),
           ("MOROCCO", 0), ("MOZAMBIQUE", 0), ("PERU", 1), ("CHINA", 2), ("ROMANIA", 3),
           ("SAUDI ARABIA", 4), ("VIETNAM", 2), ("RUSSIA", 3), ("UNITED KINGDOM", 3),
           ("UNITED STATES", 1)]

# TPC-H colour words for part names.
COLORS = ["almond", "antique", "aquamarine", "azure", "beige", "bisque", "black", "blanched",
          "blue", "blush", "brown", "burlywood", "burnished", "chartreuse", "chiffon",
          "chocolate", "coral", "cornflower", "cornsilk", "cream", "cyan", "dark", "deep",
          "dim", "dodger", "drab", "firebrick", "floral", "forest", "frosted", "gainsboro",
          "ghost", "goldenrod", "green", "grey", "honeydew", "hot", "indian", "ivory", "khaki",
          "lace", "lavender", "lawn", "lemon", "light", "lime", "linen", "magenta", "maroon",
          "medium", "metallic", "midnight", "mint", "misty", "moccasin", "navajo", "navy",
          "olive", "orange", "orchid", "pale", "papaya", "peach", "peru", "pink", "plum",
          "powder", "puff", "purple", "red", "rose", "rosy", "royal", "saddle", "salmon",
          "sandy", "seashell", "sienna", "sky", "slate", "smoke", "snow", "spring", "steel",
          "tan", "thistle", "tomato", "turquoise", "violet", "wheat", "white", "yellow"]

# TPC-H part type syllables (first, second, third word).
TYPE_SIZES = ["STANDARD", "SMALL", "MEDIUM", "LARGE", "ECONOMY", "PROMO"]
TYPE_FINISHES = ["ANODIZED", "BURNISHED", "PLATED", "POLISHED", "BRUSHED"]
TYPE_METALS = ["TIN", "NICKEL", "BRASS", "STEEL", "COPPER"]
# TPC-H container syllables (first, second word).
CONTAINER_SIZES = ["SM", "LG", "MED", "JUMBO", "WRAP"]
CONTAINER_KINDS = ["CASE", "BOX", "BAG", "JAR", "PKG", "PACK", "CAN", "DRUM"]
# TPC-H customer market segments.
SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "MACHINERY", "HOUSEHOLD"]
# TPC-H order priorities.
PRIORITIES = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"]
# TPC-H line item shipping instructions and modes.
INSTRUCTIONS = ["DELIVER IN PERSON", "COLLECT COD", "NONE", "TAKE BACK RETURN"]
MODES = ["REG AIR", "AIR", "RAIL", "SHIP", "TRUCK", "MAIL", "FOB"]

# Word pool for free text, by part of speech, from the TPC-H text grammar.
NOUNS = ["packages", "requests", "accounts", "deposits", "foxes", "ideas", "theodolites", "pinto beans", "instructions", "dependencies",
         "excuses", "platelets", "asymptotes", "courts", "dolphins", "multipliers",
         "sauternes", "warthogs", "frets", "dinos", "attainments", "somas", "Tiresias",
         "patterns", "forges", "braids", "hockey players", "frays", "warhorses", "dugouts",
         "notornis", "epitaphs", "pearls", "tithes", "waters", "orbits", "gifts", "sheaves",
         "depths", "sentiments", "decoys", "realms", "pains", "grouches", "escapades"]
VERBS = ["sleep", "wake", "are", "cajole", "haggle", "nag", "use", "boost", "affix",
         "detect", "integrate", "maintain", "nod", "was", "lose", "sublate", "solve",
         "thrash", "promise", "engage", "hinder", "print", "x-ray", "breach", "eat", "grow",
         "impress", "mold", "poach", "serve", "run", "dazzle", "snooze", "doze", "unwind",
         "kindle", "play", "hang", "believe", "doubt"]
ADJECTIVES = ["furious", "sly", "careful", "blithe", "quick", "fluffy", "slow", "quiet",
              "ruthless", "thin", "close", "dogged", "daring", "brave", "stealthy",
              "permanent", "enticing", "idle", "busy", "regular", "final", "ironic", "even",
              "bold", "silent", "special", "pending", "express", "unusual"]
ADVERBS = ["sometimes", "always", "never", "furiously", "slyly", "carefully", "blithely",
           "quickly", "fluffily", "slowly", "quietly", "ruthlessly", "thinly", "closely",
           "doggedly", "daringly", "bravely", "stealthily", "permanently", "enticingly",
           "idly", "busily", "regularly", "finally", "ironically", "evenly", "boldly",
           "silently"]
PREPOSITIONS = ["about", "above", "according to", "across", "after", "against", "along",
                "alongside of", "among", "around", "at", "atop", "before", "behind",
                "beneath", "beside", "besides", "between", "beyond", "by", "despite",
                "during", "except", "for", "from", "in place of", "inside", "instead of",
                "into", "near", "of", "on", "outside", "over", "past", "since", "through",
                "throughout", "to", "toward", "under", "until", "up", "upon", "without",
                "with", "within"]
# How often a word is drawn against one that isn't listed here. As in TPC-H text a few words are
# common and most are rare, but these weights are this generator's own, not the specification's.
WORD_WEIGHTS = {
    "packages": 40, "requests": 40, "accounts": 40, "deposits": 40, "foxes": 20, "ideas": 20, "theodolites": 20, "pinto beans": 20,
    "instructions": 20, "dependencies": 10, "excuses": 10, "platelets": 10, "asymptotes": 10, "courts": 5, "dolphins": 5,
    "sleep": 20, "wake": 20, "are": 20, "cajole": 20, "haggle": 20, "nag": 10, "use": 10, "boost": 10, "affix": 5, "detect": 5, "integrate": 5,
    "regular": 50, "final": 40, "ironic": 40, "even": 30, "bold": 20, "silent": 10, "special": 20, "pending": 20, "express": 20, "unusual": 20,
    "furiously": 50, "slyly": 50, "carefully": 50, "blithely": 40, "quickly": 30, "fluffily": 20,
    "about": 50, "above": 50, "according to": 50, "across": 50, "after": 50, "against": 40, "along": 40, "among": 30, "around": 30, "at": 50}
# Sentence shape: which word list each position of a sentence draws from.
SENTENCE = [ADJECTIVES, NOUNS, ADVERBS, VERBS, PREPOSITIONS, ADJECTIVES, NOUNS]

ORDER_START = dt.date(1992, 1, 1)
ORDER_END = dt.date(1998, 8, 2)
CURRENT_DATE = "1995-06-17"


def _scaled(base: int, scale: float | Fraction) -> int:
    return max(1, int(base * Fraction(repr(scale) if isinstance(scale, float) else scale)))


def rows_at_scale(table: str, scale: float | Fraction) -> int:
    """``floor(base rows x scale)``, at least 1, computed exactly."""
    return _scaled(BASE_ROWS[table], scale)


def check_parameters(scale: float, slices: int, parallelism: int | None = None) -> None:
    """Reject scale or slice count at or below 0, and more slices than parallelism."""
    if not scale > 0:
        raise ValueError(f"scale must be above 0, got {scale}")
    if slices <= 0:
        raise ValueError(f"slice count must be above 0, got {slices}")
    if parallelism is not None:
        if parallelism <= 0:
            raise ValueError(f"parallelism must be above 0, got {parallelism}")
        if slices > parallelism:
            raise ValueError(f"{slices} slices exceed the parallelism of {parallelism}")


def free_text(seed: int, tag: str, key: list[Column], min_len: int, max_len: int) -> Column:
    """Words from the pool in sentence order, by their weights, cut to a length in ``min_len..max_len``."""
    # Constant arrays, in which a word stands as often as its weight says.
    lists = F.array(*[F.flatten(F.array(*[F.array_repeat(F.lit(w), F.lit(WORD_WEIGHTS.get(w, 1))) for w in words]))
                      for words in SENTENCE])
    shape = len(SENTENCE)
    n_words = max_len // 3 + 2

    def word(i: Column) -> Column:
        chosen = F.element_at(lists, (F.pmod(i, F.lit(shape)) + 1).cast("int"))
        h = hash_bits(seed, tag, *key, i)
        return F.element_at(chosen, (F.pmod(h, F.size(chosen)) + 1).cast("int"))

    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(n_words - 1)), word), " ")
    length = uniform_int(seed, tag + ".len", min_len, max_len, *key).cast("int")
    return F.rtrim(F.substring(text, 1, length))


def _keys(spark: SparkSession, n: int, slices: int, start: int = 1) -> DataFrame:
    return spark.range(start, start + n, 1, slices)


def _phone(seed: int, tag: str, nation: Column, key: Column) -> Column:
    return F.format_string("%02d-%03d-%03d-%04d", nation + F.lit(10),
                           uniform_int(seed, tag + ".1", 100, 999, key),
                           uniform_int(seed, tag + ".2", 100, 999, key),
                           uniform_int(seed, tag + ".3", 1000, 9999, key))


def _address(seed: int, tag: str, key: Column) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.lit(tag), key.cast("string")), 512)
    return F.substring(digest, 1, uniform_int(seed, tag + ".len", 10, 40, key).cast("int"))


def _cents(seed: int, tag: str, low: int, high: int, key: list[Column]) -> Column:
    return (uniform_int(seed, tag, low, high, *key).cast("double") / F.lit(100.0))


def region(spark: SparkSession, seed: int = DEFAULT_SEED) -> DataFrame:
    """The five regions, once each."""
    k = F.col("id")
    return spark.range(0, len(REGIONS), 1, 1).select(
        k.alias("r_regionkey"),
        F.element_at(F.array(*[F.lit(r) for r in REGIONS]), (k + 1).cast("int")).alias("r_name"),
        free_text(seed, "r_comment", [k], 31, 115).alias("r_comment"))


def nation(spark: SparkSession, seed: int = DEFAULT_SEED) -> DataFrame:
    """The 25 nations with their region keys, once each."""
    k = F.col("id")
    idx = (k + 1).cast("int")
    return spark.range(0, len(NATIONS), 1, 1).select(
        k.alias("n_nationkey"),
        F.element_at(F.array(*[F.lit(n) for n, _ in NATIONS]), idx).alias("n_name"),
        F.element_at(F.array(*[F.lit(r) for _, r in NATIONS]), idx).cast("bigint").alias("n_regionkey"),
        free_text(seed, "n_comment", [k], 31, 114).alias("n_comment"))


def supplier(spark: SparkSession, scale: float, slices: int = 1,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """``10,000 x SF`` suppliers."""
    check_parameters(scale, slices)
    k = F.col("id")
    nat = uniform_int(seed, "s_nationkey", 0, 24, k)
    return _keys(spark, rows_at_scale("supplier", scale), slices).select(
        k.alias("s_suppkey"), F.format_string("Supplier#%09d", k).alias("s_name"),
        _address(seed, "s_address", k).alias("s_address"), nat.alias("s_nationkey"),
        _phone(seed, "s_phone", nat, k).alias("s_phone"),
        _cents(seed, "s_acctbal", -99999, 999999, [k]).alias("s_acctbal"),
        free_text(seed, "s_comment", [k], 25, 100).alias("s_comment"))


def customer(spark: SparkSession, scale: float, slices: int = 1,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """``150,000 x SF`` customers in five market segments."""
    check_parameters(scale, slices)
    k = F.col("id")
    nat = uniform_int(seed, "c_nationkey", 0, 24, k)
    return _keys(spark, rows_at_scale("customer", scale), slices).select(
        k.alias("c_custkey"), F.format_string("Customer#%09d", k).alias("c_name"),
        _address(seed, "c_address", k).alias("c_address"), nat.alias("c_nationkey"),
        _phone(seed, "c_phone", nat, k).alias("c_phone"),
        _cents(seed, "c_acctbal", -99999, 999999, [k]).alias("c_acctbal"),
        pick(seed, "c_mktsegment", SEGMENTS, k).alias("c_mktsegment"),
        free_text(seed, "c_comment", [k], 29, 116).alias("c_comment"))


def retail_price_cents(partkey: Column) -> Column:
    """TPC-H retail price in cents: ``90000 + (key div 10) mod 20001 + 100 (key mod 1000)``."""
    return (F.lit(90000) + F.pmod(F.floor(partkey / 10), F.lit(20001))
            + F.lit(100) * F.pmod(partkey, F.lit(1000))).cast("bigint")


# Strides through the colour list: odd and not a multiple of 23, so coprime
# with its 92 entries, which makes five steps from any start distinct.
_STRIDES = [d for d in range(1, len(COLORS)) if d % 2 == 1 and d % 23 != 0]


def _part_name(seed: int, k: Column) -> Column:
    colours = F.array(*[F.lit(c) for c in COLORS])
    start = uniform_int(seed, "p_name.start", 0, len(COLORS) - 1, k)
    stride = F.element_at(F.array(*[F.lit(d) for d in _STRIDES]),
                          uniform_int(seed, "p_name.stride", 1, len(_STRIDES), k).cast("int"))
    picks = [F.element_at(colours, (F.pmod(start + F.lit(j) * stride, F.lit(len(COLORS))) + 1)
                          .cast("int")) for j in range(5)]
    return F.concat_ws(" ", *picks)


def part(spark: SparkSession, scale: float, slices: int = 1,
         seed: int = DEFAULT_SEED) -> DataFrame:
    """``200,000 x SF`` parts with the TPC-H retail price formula."""
    check_parameters(scale, slices)
    k = F.col("id")
    m = uniform_int(seed, "p_mfgr", 1, 5, k)
    n = uniform_int(seed, "p_brand", 1, 5, k)
    p_type = F.concat_ws(" ", pick(seed, "p_type.1", TYPE_SIZES, k),
                         pick(seed, "p_type.2", TYPE_FINISHES, k),
                         pick(seed, "p_type.3", TYPE_METALS, k))
    container = F.concat_ws(" ", pick(seed, "p_container.1", CONTAINER_SIZES, k),
                            pick(seed, "p_container.2", CONTAINER_KINDS, k))
    return _keys(spark, rows_at_scale("part", scale), slices).select(
        k.alias("p_partkey"), _part_name(seed, k).alias("p_name"),
        F.concat(F.lit("Manufacturer#"), m.cast("string")).alias("p_mfgr"),
        F.concat(F.lit("Brand#"), m.cast("string"), n.cast("string")).alias("p_brand"),
        p_type.alias("p_type"), uniform_int(seed, "p_size", 1, 50, k).cast("int").alias("p_size"),
        container.alias("p_container"),
        (retail_price_cents(k).cast("double") / F.lit(100.0)).alias("p_retailprice"),
        free_text(seed, "p_comment", [k], 5, 22).alias("p_comment"))


def partsupp_suppkey(partkey: Column, i: Column, suppliers: int) -> Column:
    """TPC-H supplier of a part's i-th supplier row (i in 0..3)."""
    s = F.lit(suppliers)
    step = F.lit(suppliers // 4) + F.floor((partkey - 1) / s)
    return (F.pmod(partkey + i * step, s) + 1).cast("bigint")


def partsupp(spark: SparkSession, scale: float, slices: int = 1,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """Four supplier rows per part by the TPC-H supplier rule."""
    check_parameters(scale, slices)
    suppliers = rows_at_scale("supplier", scale)
    rows = _keys(spark, rows_at_scale("part", scale), slices).select(
        F.col("id").alias("ps_partkey"), F.explode(F.sequence(F.lit(0), F.lit(3))).alias("i"))
    k, i = F.col("ps_partkey"), F.col("i")
    return rows.select(
        "ps_partkey", partsupp_suppkey(k, i, suppliers).alias("ps_suppkey"),
        uniform_int(seed, "ps_availqty", 1, 9999, k, i).cast("int").alias("ps_availqty"),
        _cents(seed, "ps_supplycost", 100, 100000, [k, i]).alias("ps_supplycost"),
        free_text(seed, "ps_comment", [k, i], 49, 198).alias("ps_comment"))


def order_key(j: Column) -> Column:
    """Sparse TPC-H order key of the j-th order: 8 of every 32 values are used."""
    return (F.floor(j / 8) * 32 + F.pmod(j, F.lit(8)) + 1).cast("bigint")


def _order_values(seed: int, okey: Column, customers: int) -> dict[str, Column]:
    allowed = customers - customers // 3
    r = uniform_int(seed, "o_custkey", 0, allowed - 1, okey)
    custkey = (F.floor(r / 2) * 3 + F.pmod(r, F.lit(2)) + 1).cast("bigint")
    span = (ORDER_END - ORDER_START).days
    odate = F.date_add(F.lit(ORDER_START), uniform_int(seed, "o_orderdate", 0, span, okey).cast("int"))
    lines = uniform_int(seed, "o_lines", 1, 7, okey).cast("int")
    return {"o_custkey": custkey, "o_orderdate": odate, "lines": lines}


def line_values(seed: int, okey: Column, odate: Column, ln: Column, parts: int,
                suppliers: int) -> dict[str, Column]:
    """Every line item column as an expression of its order key, order date and number."""
    key = [okey, ln]
    partkey = uniform_int(seed, "l_partkey", 1, parts, *key)
    qty = uniform_int(seed, "l_quantity", 1, 50, *key)
    ext_cents = qty * retail_price_cents(partkey)
    disc = uniform_int(seed, "l_discount", 0, 10, *key)
    tax = uniform_int(seed, "l_tax", 0, 8, *key)
    ship = F.date_add(odate, uniform_int(seed, "l_shipdate", 1, 121, *key).cast("int"))
    commit = F.date_add(odate, uniform_int(seed, "l_commitdate", 30, 90, *key).cast("int"))
    receipt = F.date_add(ship, uniform_int(seed, "l_receiptdate", 1, 30, *key).cast("int"))
    today = F.lit(dt.date.fromisoformat(CURRENT_DATE))
    returnflag = F.when(receipt <= today, pick(seed, "l_returnflag", ["R", "A"], *key)).otherwise(
        F.lit("N"))
    linestatus = F.when(ship > today, F.lit("O")).otherwise(F.lit("F"))
    return {
        "l_partkey": partkey.cast("bigint"),
        "l_suppkey": partsupp_suppkey(partkey, uniform_int(seed, "l_suppkey", 0, 3, *key),
                                      suppliers),
        "l_linenumber": ln.cast("int"),
        "l_quantity": qty.cast("double"),
        "l_extendedprice": ext_cents.cast("double") / F.lit(100.0),
        "l_discount": disc.cast("double") / F.lit(100.0),
        "l_tax": tax.cast("double") / F.lit(100.0),
        "l_returnflag": returnflag, "l_linestatus": linestatus,
        "l_shipdate": ship, "l_commitdate": commit, "l_receiptdate": receipt,
        "l_shipinstruct": pick(seed, "l_shipinstruct", INSTRUCTIONS, *key),
        "l_shipmode": pick(seed, "l_shipmode", MODES, *key),
        "l_comment": free_text(seed, "l_comment", key, 10, 43),
        # Line charge in millionths of a unit: cents x (100 + tax%) x (100 - discount%).
        "_charge": (ext_cents * (F.lit(100) + tax) * (F.lit(100) - disc)).cast("bigint"),
    }


LINEITEM_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity",
                    "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_linestatus",
                    "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipinstruct",
                    "l_shipmode", "l_comment"]


def _order_rows(spark: SparkSession, scale: float, slices: int, seed: int) -> DataFrame:
    j = F.col("id")
    okey = order_key(j)
    values = _order_values(seed, okey, rows_at_scale("customer", scale))
    return _keys(spark, rows_at_scale("orders", scale), slices, start=0).select(
        j.alias("j"), okey.alias("o_orderkey"), *[c.alias(n) for n, c in values.items()])


def orders(spark: SparkSession, scale: float, slices: int = 1,
           seed: int = DEFAULT_SEED) -> DataFrame:
    """``1,500,000 x SF`` orders; total price and status agree with their line items."""
    check_parameters(scale, slices)
    parts, suppliers = rows_at_scale("part", scale), rows_at_scale("supplier", scale)
    base = _order_rows(spark, scale, slices, seed)
    okey, odate = F.col("o_orderkey"), F.col("o_orderdate")

    def summary(ln: Column) -> Column:
        v = line_values(seed, okey, odate, ln, parts, suppliers)
        return F.struct(v["_charge"].alias("charge"), v["l_linestatus"].alias("status"))

    lines = F.transform(F.sequence(F.lit(1), F.col("lines")), summary)
    charge = F.aggregate(lines, F.lit(0).cast("bigint"), lambda acc, x: acc + x["charge"])
    total = (F.floor((charge + F.lit(5000)) / F.lit(10000)).cast("double") / F.lit(100.0))
    status = (F.when(F.forall(lines, lambda x: x["status"] == "F"), F.lit("F"))
              .when(F.forall(lines, lambda x: x["status"] == "O"), F.lit("O"))
              .otherwise(F.lit("P")))
    clerks = _scaled(1000, scale)
    return base.select(
        "o_orderkey", "o_custkey", status.alias("o_orderstatus"), total.alias("o_totalprice"),
        "o_orderdate", pick(seed, "o_orderpriority", PRIORITIES, okey).alias("o_orderpriority"),
        F.format_string("Clerk#%09d", uniform_int(seed, "o_clerk", 1, clerks, okey)).alias("o_clerk"),
        F.lit(0).cast("bigint").alias("o_shippriority"),
        free_text(seed, "o_comment", [okey], 19, 78).alias("o_comment"))


def lineitem(spark: SparkSession, scale: float, slices: int = 1,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """1 to 7 line items per generated order."""
    check_parameters(scale, slices)
    parts, suppliers = rows_at_scale("part", scale), rows_at_scale("supplier", scale)
    base = _order_rows(spark, scale, slices, seed)
    exploded = base.select("o_orderkey", "o_orderdate",
                           F.explode(F.sequence(F.lit(1), F.col("lines"))).alias("ln"))
    v = line_values(seed, F.col("o_orderkey"), F.col("o_orderdate"), F.col("ln"), parts, suppliers)
    cols = [F.col("o_orderkey").alias("l_orderkey")] + [
        v[c].alias(c) for c in LINEITEM_COLUMNS[1:]]
    return exploded.select(*cols)


GENERATORS = {"region": region, "nation": nation, "supplier": supplier, "customer": customer,
              "part": part, "partsupp": partsupp, "orders": orders, "lineitem": lineitem}
TABLE_ORDER = list(GENERATORS)


def generate(spark: SparkSession, table: str, scale: float, slices: int = 1,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """One generated table by name."""
    check_parameters(scale, slices)
    fn = GENERATORS[table]
    if table in ("region", "nation"):
        return fn(spark, seed)
    return fn(spark, scale, slices, seed)


def generate_partitioned(spark: SparkSession, table: str, scale: float, slices: int,
                         parallelism: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """A table as ``slices`` slices, each row tagged with its 1-based ``slice``.

    Slices are equal ranges of the table's driving key (the order for line
    items), so a row's slice depends only on the scale and slice count.
    """
    check_parameters(scale, slices, parallelism)
    df = generate(spark, table, scale, slices, seed)
    if table in ("region", "nation"):
        return df.withColumn("slice", F.lit(1))
    driver_key = {"supplier": "s_suppkey", "customer": "c_custkey", "part": "p_partkey",
                  "partsupp": "ps_partkey"}
    if table in driver_key:
        n = rows_at_scale("part" if table == "partsupp" else table, scale)
        index = F.col(driver_key[table]) - 1
    else:
        n = rows_at_scale("orders", scale)
        okey = F.col("o_orderkey" if table == "orders" else "l_orderkey")
        index = F.floor((okey - 1) / 32) * 8 + F.pmod(okey - 1, F.lit(32))
    return df.withColumn("slice", (F.floor(index * slices / F.lit(n)) + 1).cast("int"))

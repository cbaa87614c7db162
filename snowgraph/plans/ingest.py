"""Loading order requests into the snowflake warehouse.

A request is one submitted order with its items nested.  Loading a batch:

1. validate every request against the store as it stood before the batch; a request
   breaking any rule is rejected whole, with every rule it breaks;
2. derive new lookup rows (markets, countries, states, cities, segments, ship modes,
   categories, sub-categories), customers and products from accepted requests only;
   the lowest ``seq`` using a name decides its attributes, and nothing existing is
   ever updated;
3. write one header per accepted request and one line per item;
4. record the batch as loaded, last.

Per-request rules are column expressions over the item array (no shuffle); rules that
need the store share one join on the keys that requests bring.  New rows get
repeatable ids (see :mod:`snowgraph.functions.keys`), so a rerun writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowgraph.functions.keys import surrogate_key
from snowgraph.session import new_output_dir
from snowgraph.sources.store import BatchWriter, OrderStore
from snowgraph.sources.tables import NAME_WIDTH, POSTAL_CODE_WIDTH, read_table

MONEY = "decimal(38,10)"

# Rule names, as reported in ``reasons``.
RULES = ("discount", "duplicate_order", "missing", "no_items", "order_exists",
         "product_conflict", "quantity", "too_long")

# Request columns that must be present, and the item fields that must be present.
REQUIRED_REQUEST_COLUMNS = ("order_date", "ship_mode", "segment", "market", "country",
                            "state", "city")
REQUIRED_ITEM_FIELDS = ("category", "sub_category", "product", "quantity", "sales",
                        "shipping_cost")
# Text that is stored in 100-character columns.
NAMED_REQUEST_COLUMNS = ("customer_name", "ship_mode", "segment", "market", "country",
                         "state", "city")
NAMED_ITEM_FIELDS = ("category", "sub_category", "product")

# Lookup kinds named directly by a request column.
NAMED_KINDS = {"market": "market", "segment": "segment", "ship_mode": "ship_mode"}
# Geography levels: kind -> (request column, parent kind or None).
GEOGRAPHY = {"country": "market", "state": "country", "city": "state"}


# ---------------------------------------------------------------------------
# Validation.
# ---------------------------------------------------------------------------

def _any_item(pred) -> Column:
    return F.coalesce(F.exists("items", pred), F.lit(False))


def _conflict_candidates() -> Column:
    """Product names that appear with two different (category, sub_category) pairs.

    The (product, category, sub_category) triples are sorted, so two neighbours with one
    product name reveal a conflict: O(k log k) per request.  They are passed on as the
    argument of a function, as Spark would sort them anew for every item otherwise.
    """
    triples = F.sort_array(F.transform(
        F.filter("items", lambda x: x.product.isNotNull()),
        lambda x: F.struct(x.product.alias("p"), x.category.alias("c"),
                           x.sub_category.alias("s"))))

    def conflicts(t: Column) -> Column:
        return F.filter(t, lambda x, i: (x.p == F.get(t, i - 1).p) & ~x.eqNullSafe(F.get(t, i - 1)))

    return F.array_distinct(F.transform(F.transform(F.array(triples), conflicts)[0], lambda x: x.p))


def _local_checks(requests: DataFrame) -> DataFrame:
    """Rules that need only the request itself, as boolean columns."""
    no_items = F.coalesce(F.size("items") <= 0, F.lit(True))
    missing_fields = F.lit(False)
    for c in REQUIRED_REQUEST_COLUMNS:
        missing_fields = missing_fields | F.col(c).isNull()
    missing_item = _any_item(lambda x: x.isNull() | F.greatest(
        *[x[f].isNull() for f in REQUIRED_ITEM_FIELDS]))
    too_long = F.lit(False)
    for c in NAMED_REQUEST_COLUMNS:
        too_long = too_long | F.coalesce(F.length(c) > NAME_WIDTH, F.lit(False))
    too_long = (too_long
                | F.coalesce(F.length("postal_code") > POSTAL_CODE_WIDTH, F.lit(False))
                | _any_item(lambda x: F.greatest(
                    *[F.coalesce(F.length(x[f]) > NAME_WIDTH, F.lit(False))
                      for f in NAMED_ITEM_FIELDS])))
    return (requests
            .withColumn("_no_items", no_items)
            .withColumn("_missing", missing_fields | missing_item)
            .withColumn("_quantity", _any_item(lambda x: x.quantity < 0))
            .withColumn("_discount", _any_item(lambda x: x.discount > 90))
            .withColumn("_too_long", too_long))


def check_requests(requests: DataFrame, header_ids: DataFrame, customer_ids: DataFrame,
                   product_names: DataFrame) -> DataFrame:
    """Every request with ``reasons`` (sorted rule names; empty when accepted).

    ``header_ids``, ``customer_ids`` and ``product_names`` are the store as it stood
    before these requests: single-column frames of stored order ids, customer ids and
    product names.
    """
    stored = [ids.select(F.lit(kind).alias("kind"), F.col(ids.columns[0]).alias("value"), F.lit(True).alias("found"))
              for kind, ids in (("customer", customer_ids), ("order", header_ids), ("product", product_names))]
    # Every key that a request brings, in one pass over the feed and one join with the store.
    keys = requests.select("seq", F.explode(F.concat(
        F.array(F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("value")),
                F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("value"))),
        F.coalesce(F.transform(_conflict_candidates(), lambda name: F.struct(F.lit("product").alias("kind"),
                                                                             name.alias("value"))),
                   F.array()))).alias("key")).select("seq", "key.*").where("value IS NOT NULL")
    found = F.coalesce("found", F.lit(False))
    flags = (keys.join(stored[0].union(stored[1]).union(stored[2]), ["kind", "value"], "left")
             .where((F.col("kind") == "product") != found)
             .groupBy("seq").agg(F.collect_set("kind").alias("_flags")))
    checked = _local_checks(requests).join(flags, "seq", "left")

    def flag(kind: str) -> Column:
        """A stored customer or order, or a conflicting product that is not stored."""
        return F.coalesce(F.array_contains("_flags", kind), F.lit(False))

    no_name = F.col("customer_name").isNull() & ~flag("customer")
    reasons = F.array_compact(F.array(
        F.when(F.col("_discount"), F.lit("discount")),
        F.when(F.col("_missing") | no_name, F.lit("missing")),
        F.when(F.col("_no_items"), F.lit("no_items")),
        F.when(flag("order"), F.lit("order_exists")),
        F.when(flag("product"), F.lit("product_conflict")),
        F.when(F.col("_quantity"), F.lit("quantity")),
        F.when(F.col("_too_long"), F.lit("too_long"))))
    checked = (checked.withColumn("_base", reasons)
               .withColumn("_known_customer", flag("customer")))
    # duplicate_order: a later request reusing the id of a lower seq that breaks no
    # other rule.  Requests without an id are each a window partition of their own.
    same_id = Window.partitionBy("order_id", F.when(F.col("order_id").isNull(), F.col("seq")))
    first_clean = F.min(F.when(F.size("_base") == 0, F.col("seq"))).over(same_id)
    out = checked.withColumn("_dup", F.coalesce(F.col("order_id").isNotNull() & (F.col("seq") > first_clean),
                                                F.lit(False)))
    final = F.array_sort(F.concat(
        "_base", F.when(F.col("_dup"), F.array(F.lit("duplicate_order")))
                  .otherwise(F.array().cast("array<string>"))))
    return (out.withColumn("reasons", final)
               .withColumn("accepted", F.size("reasons") == 0)
               .drop("_no_items", "_missing", "_quantity", "_discount", "_too_long",
                     "_flags", "_base", "_dup"))


# Columns of a validation result kept per batch by streaming loads.
CHECKED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reasons", T.ArrayType(T.StringType()))])


def mark_repeated_ids(checked: DataFrame, earlier_ids: DataFrame) -> DataFrame:
    """Add ``duplicate_order`` to requests reusing an id accepted by an earlier batch."""
    repeat = (checked.where(F.col("order_id").isNotNull())
              .join(earlier_ids.select("order_id"), "order_id", "left_semi")
              .select("seq", F.lit(True).alias("_again")))
    reasons = F.when(F.col("_again").isNull(), F.col("reasons")).otherwise(
        F.array_sort(F.array_distinct(F.concat("reasons", F.array(F.lit("duplicate_order"))))))
    return (checked.join(repeat, "seq", "left")
            .withColumn("reasons", reasons)
            .withColumn("accepted", F.size("reasons") == 0)
            .drop("_again"))


def _store_keys(header_ids: DataFrame, customers: DataFrame, products: DataFrame):
    return (header_ids.select("id"), customers.select("id"), products.select("name"))


def checked_requests(spark: SparkSession, root: str) -> DataFrame:
    """All requests of ``root`` checked against the stored tables of ``root``."""
    requests = read_table(spark, root, "order_requests")
    return check_requests(requests, *_store_keys(read_table(spark, root, "order_headers"),
                                                 read_table(spark, root, "shop_customers"),
                                                 read_table(spark, root, "shop_products")))


def validate_order_requests(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """(seq, order_id, accepted, reasons) for every request.

    Accepted requests are written to ``<out>/accepted`` and rejected ones, with their
    reasons, to ``<out>/quarantine``.
    """
    out = out_dir or new_output_dir(spark, "validated_requests")
    checked_requests(spark, root).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("accepted").drop("accepted", "reasons", "_known_customer") \
        .write.parquet(f"{out}/accepted")
    checked.where(~F.col("accepted")).select("seq", "order_id", "reasons") \
        .write.parquet(f"{out}/quarantine")
    return checked.select("seq", "order_id", "accepted", "reasons")


def rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests breaking each rule, and a final 'accepted' row."""
    checked = checked_requests(spark, root).select("seq", "accepted", "reasons")
    return (checked.select(F.explode(F.when(F.col("accepted"), F.array(F.lit("accepted")))
                                     .otherwise(F.col("reasons"))).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("requests")))


# ---------------------------------------------------------------------------
# New dimension rows derived from accepted requests.
# ---------------------------------------------------------------------------

def _text_null() -> Column:
    return F.lit(None).cast("string")


def lookup_usage(accepted: DataFrame) -> DataFrame:
    """Every lookup name an accepted request uses, one row per use.

    Columns: kind, name, category (the parent category of a sub-category, else
    null), parent_kind, parent_name, postal_code, seq, position.  Request-level names
    have position -1 so that they sort before the items of the same request.
    """
    request_level = [
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("name"),
                 _text_null().alias("category"), _text_null().alias("parent_kind"),
                 _text_null().alias("parent_name"), _text_null().alias("postal_code"))
        for kind, column in NAMED_KINDS.items()]
    request_level += [
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name"),
                 _text_null().alias("category"), F.lit(parent).alias("parent_kind"),
                 F.col(parent).alias("parent_name"),
                 (F.col("postal_code") if kind == "city" else _text_null()).alias("postal_code"))
        for kind, parent in GEOGRAPHY.items()]
    from_requests = (accepted.select("seq", F.explode(F.array(*request_level)).alias("u"))
                     .select("u.*", "seq", F.lit(-1).alias("position")))
    from_items = (request_items(accepted).select("seq", "position", F.explode(F.array(
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("name"),
                 _text_null().alias("category"), _text_null().alias("parent_kind"),
                 _text_null().alias("parent_name"), _text_null().alias("postal_code")),
        F.struct(F.lit("sub_category").alias("kind"), F.col("sub_category").alias("name"),
                 F.col("category").alias("category"), F.lit("category").alias("parent_kind"),
                 F.col("category").alias("parent_name"), _text_null().alias("postal_code")),
    )).alias("u")).select("u.*", "seq", "position"))
    usage = from_requests.unionByName(from_items).where(F.col("name").isNotNull())
    # A sub-category is only a lookup row together with its category.
    return usage.where((F.col("kind") != "sub_category") | F.col("category").isNotNull())


def stored_lookup_keys(dims: DataFrame) -> DataFrame:
    """(kind, name, category, id) of stored lookups; category is set for sub-categories."""
    cats = dims.where(F.col("kind") == "category").select(
        F.col("id").alias("parent_id"), F.col("name").alias("category"))
    subs = (dims.where(F.col("kind") == "sub_category").join(cats, "parent_id")
            .select("kind", "name", "category", "id"))
    others = dims.where(F.col("kind") != "sub_category").select(
        "kind", "name", _text_null().alias("category"), "id")
    return others.unionByName(subs)


def _lookup_id(kind: Column, name: Column, category: Column) -> Column:
    """Repeatable id of a lookup row: sub-categories are keyed with their category."""
    return F.when(kind == "sub_category",
                  surrogate_key(F.lit("sub_category"), F.concat_ws("|", name, category))) \
            .otherwise(surrogate_key(kind, name))


def new_lookup_rows(accepted: DataFrame, dims: DataFrame) -> DataFrame:
    """Lookup names of accepted requests that the store lacks, one row per new name.

    Columns: kind, name, category, parent_kind, parent_name, postal_code, first_seq,
    id.  Names compare exactly and are matched on their own kind only; the parent and
    postal code come from the first use (lowest seq, then position).
    """
    keys = ["kind", "name", "_ckey"]
    usage = lookup_usage(accepted).withColumn("_ckey", F.coalesce("category", F.lit("")))
    stored = (stored_lookup_keys(dims)
              .select("kind", "name", F.coalesce("category", F.lit("")).alias("_ckey")))
    return (_first_uses(usage, keys, stored, ["category", "parent_kind", "parent_name", "postal_code"])
            .select("kind", "name", "category", "parent_kind", "parent_name", "postal_code", "first_seq")
            .withColumn("id", _lookup_id(F.col("kind"), F.col("name"), F.col("category"))))


def _first_uses(usage: DataFrame, keys: list[str], stored: DataFrame, attributes: list[str]) -> DataFrame:
    """``keys`` not in ``stored``, with the attributes and ``first_seq`` of their first use.

    All uses are reduced to their smallest seq first; attributes are looked up only for what
    is new, which is little.
    """
    new = usage.groupBy(*keys).agg(F.min("seq").alias("seq")).join(stored, keys, "left_anti")
    return (usage.join(new, [*keys, "seq"]).groupBy(*keys, F.col("seq").alias("first_seq"))
            .agg(F.min_by(F.struct(*attributes), "position").alias("_first"))
            .select(*keys, "first_seq", *(f"_first.{a}" for a in attributes)))


def lookup_ids(dims: DataFrame, new_rows: DataFrame) -> DataFrame:
    """(kind, name, id): stored names (smallest id) plus new ones, for every kind but
    sub-category (whose names are not unique on their own)."""
    stored = (dims.where(F.col("kind") != "sub_category").groupBy("kind", "name")
              .agg(F.min("id").alias("id")))
    return stored.unionByName(new_rows.where(F.col("kind") != "sub_category")
                              .select("kind", "name", "id"))


def new_named_dimensions(accepted: DataFrame, dims: DataFrame,
                         new_rows: DataFrame | None = None) -> DataFrame:
    """(kind, name, first_seq, id) for market, segment and ship-mode names not stored."""
    rows = new_rows if new_rows is not None else new_lookup_rows(accepted, dims)
    return (rows.where(F.col("kind").isin(*NAMED_KINDS))
            .select("kind", "name", "first_seq", "id"))


def new_geography(accepted: DataFrame, dims: DataFrame,
                  new_rows: DataFrame | None = None) -> DataFrame:
    """(kind, name, parent_name, postal_code, first_seq) for unknown places.

    Each level is matched by its own name only; parent and postal code come from the
    lowest-seq request using the name.
    """
    rows = new_rows if new_rows is not None else new_lookup_rows(accepted, dims)
    return (rows.where(F.col("kind").isin(*GEOGRAPHY))
            .select("kind", "name", "parent_name", "postal_code", "first_seq"))


def new_customers(accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """(first_seq, customer_id, name, segment) of the customers requests create.

    A request without a customer id creates its own customer (id null here, made
    later); an id unknown to the store creates that customer once, named by its
    lowest-seq request.
    """
    anonymous = (accepted.where(F.col("customer_id").isNull())
                 .select(F.col("seq").alias("first_seq"), "customer_id",
                         F.col("customer_name").alias("name"), "segment"))
    # One row per customer id before the anti-join: a large account is one row.
    unknown = (accepted.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.min_by(F.struct(F.col("customer_name").alias("name"), "segment"),
                             "seq").alias("f"),
                    F.min("seq").alias("first_seq"))
               .join(customers.select(F.col("id").alias("customer_id")), "customer_id",
                     "left_anti")
               .select("first_seq", "customer_id", "f.name", "f.segment"))
    return anonymous.unionByName(unknown)


def request_items(requests: DataFrame) -> DataFrame:
    """One row per item with its 0-based position; repeated items stay."""
    return (requests.select("seq", "order_id", F.posexplode("items").alias("position", "it"))
            .select("seq", "order_id", F.col("position").cast("int").alias("position"),
                    "it.category", "it.sub_category", "it.product", "it.quantity",
                    "it.discount", "it.sales", "it.profit", "it.shipping_cost"))


def stored_sub_categories(dims: DataFrame) -> DataFrame:
    """(sub_category, category, id) of stored sub-category rows, by names."""
    keys = stored_lookup_keys(dims).where(F.col("kind") == "sub_category")
    return (keys.groupBy(F.col("name").alias("sub_category"), "category")
            .agg(F.min("id").alias("id")))


def new_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """(name, sub_category, category, first_seq) of product names not stored.

    A product known by name is reused whatever its sub-category; a new one takes the
    sub-category and category of its first item (lowest seq, then position).
    """
    usage = items.where(F.col("product").isNotNull()).withColumnRenamed("product", "name")
    return (_first_uses(usage, ["name"], products.select("name"), ["sub_category", "category"])
            .select("name", "sub_category", "category", "first_seq"))


def new_product_hierarchy(items: DataFrame, dims: DataFrame, products: DataFrame,
                          accepted: DataFrame | None = None,
                          new_rows: DataFrame | None = None) -> DataFrame:
    """(kind, name, sub_category, category, first_seq) of new categories,
    sub-categories and products.

    A category row names no parent; a sub-category row names its category; a
    product row names the sub-category and category of its first use.
    """
    if new_rows is None:
        new_rows = new_lookup_rows(accepted, dims)
    lookups = (new_rows.where(F.col("kind").isin("category", "sub_category"))
               .select("kind", "name", _text_null().alias("sub_category"), "category",
                       "first_seq"))
    prods = new_products(items, products).select(F.lit("product").alias("kind"), "name",
                                                 "sub_category", "category", "first_seq")
    return lookups.unionByName(prods)


def order_lines(accepted: DataFrame) -> DataFrame:
    """One line per item of accepted requests, names unresolved, null discount as 0."""
    header = accepted.select("seq", "order_date", "ship_date", "customer_id", "city",
                             "ship_mode")
    return (request_items(accepted).join(header, "seq")
            .select("seq", "position", "order_id", "order_date", "ship_date", "customer_id",
                    "city", "ship_mode", "product", "quantity",
                    F.coalesce(F.col("discount"), F.lit(0.0)).alias("discount"),
                    "sales", "profit", "shipping_cost"))


def order_summaries(accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """Per accepted request: the loaded order's totals, computed on its item array.

    Items are summed up before the join with the stored customers, and requests without a
    customer id, which are many, skip it: a join would send them all to one task.
    """
    def total(field: str) -> Column:
        present = F.filter("items", lambda x: x[field].isNotNull())
        summed = F.aggregate(present, F.lit(0).cast(MONEY),
                             lambda acc, x: (acc + x[field].cast(MONEY)).cast(MONEY))
        return F.when(F.size(present) > 0, summed.cast("double"))

    def summary(requests: DataFrame, *more: str) -> DataFrame:
        return requests.select("seq", "order_id", "order_date", "customer_name", "city",
                               F.size("items").cast("int").alias("lines"),
                               total("sales").alias("total_sales"),
                               total("profit").alias("total_profit"), *more)

    names = customers.select(F.col("id").alias("customer_id"),
                             F.col("name").alias("_stored_name"))
    named = (summary(accepted.where(F.col("customer_id").isNotNull()), "customer_id")
             .join(names, "customer_id", "left")
             .withColumn("customer_name", F.coalesce("_stored_name", "customer_name"))
             .drop("customer_id", "_stored_name"))
    return named.unionByName(summary(accepted.where(F.col("customer_id").isNull())))


# ---------------------------------------------------------------------------
# The batch load.
# ---------------------------------------------------------------------------

class OrderLoad:
    """One batch of requests loaded into an :class:`OrderStore`.

    With ``as_one_load`` the batch is one piece of a longer feed (a stream): it is
    validated as a single load of the whole feed would validate it, against the
    stored tables as they were before the feed plus the requests that earlier
    batches accepted (a repeated order id is then ``duplicate_order``).  Names,
    customers and products are always resolved against the store as it stands, so
    nothing is created twice.
    """

    def __init__(self, store: OrderStore, requests: DataFrame, batch: int,
                 as_one_load: bool = False):
        self.store, self.requests, self.batch = store, requests, batch
        self.spark = store.spark
        self.as_one_load = as_one_load
        self.writer: BatchWriter = store.begin(batch)
        self.dims = store.table("dim_names")
        self.customers = store.table("shop_customers")
        self.products = store.table("shop_products")
        self.headers = store.table("order_headers")

    def _rule_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        if not self.as_one_load:
            return _store_keys(self.headers, self.customers, self.products)
        base = self.store.base_root
        return _store_keys(read_table(self.spark, base, "order_headers"),
                           read_table(self.spark, base, "shop_customers"),
                           read_table(self.spark, base, "shop_products"))

    # Validation is written once; everything downstream reads the written rows.
    def check(self) -> DataFrame:
        checked = check_requests(self.requests, *self._rule_tables())
        if self.as_one_load:
            earlier = (self.store.added("checked_requests", CHECKED_SCHEMA)
                       .where("accepted AND order_id IS NOT NULL")
                       .select("order_id").distinct())
            checked = mark_repeated_ids(checked, earlier)
        path = f"{self.writer.folder('checked_requests')}"
        checked.write.parquet(path)
        self.checked = self.spark.read.parquet(path)
        self.accepted = self.checked.where("accepted")
        return self.checked

    def _derive(self) -> None:
        """New lookup rows with ids and parent ids, new products; computed once."""
        if hasattr(self, "new_rows"):
            return
        self.new_rows = self._materialise("new_lookups",
                                          new_lookup_rows(self.accepted, self.dims))
        self.ids = lookup_ids(self.dims, self.new_rows)
        parents = self.ids.select(F.col("kind").alias("parent_kind"),
                                  F.col("name").alias("parent_name"),
                                  F.col("id").alias("parent_id"))
        self.new_dim_rows = (self.new_rows.join(parents, ["parent_kind", "parent_name"], "left")
                             .select("id", "kind", "name", "parent_id", "postal_code"))
        self.new_product_rows = new_products(request_items(self.accepted), self.products)

    def _materialise(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result of this attempt once and read it back."""
        df.write.parquet(self.writer.folder(name))
        return self.spark.read.schema(df.schema).parquet(self.writer.folder(name))

    def _ids_of(self, kind: str, alias: str, id_alias: str) -> DataFrame:
        self._derive()
        return self.ids.where(F.col("kind") == kind).select(F.col("name").alias(alias),
                                                            F.col("id").alias(id_alias))

    def write_dimensions(self) -> None:
        """Append every new lookup row in one write; parents resolve to stored rows or
        to rows of the same write."""
        self._derive()
        self.writer.append("dim_names", self.new_dim_rows)

    def write_products(self) -> None:
        self._derive()
        sub_ids = stored_sub_categories(self.dims).unionByName(
            self.new_rows.where(F.col("kind") == "sub_category")
            .select(F.col("name").alias("sub_category"), "category", "id"))
        self.writer.append("shop_products", self.new_product_rows.join(
            sub_ids.withColumnRenamed("id", "sub_category_id"), ["sub_category", "category"],
            "left").select(surrogate_key(F.lit("product"), F.col("name")).alias("id"), "name",
                           "sub_category_id"))
        self.products_written = True

    def _segment_ids(self) -> DataFrame:
        return self._ids_of("segment", "name", "id")

    def write_customers(self) -> None:
        created = new_customers(self.accepted, self.customers)
        self.new_customer_rows = created
        ids = F.coalesce(F.col("customer_id"),
                         surrogate_key(F.lit("customer"), F.lit(self.batch), F.col("first_seq")))
        self.writer.append("shop_customers", created.join(
            self._segment_ids().select(F.col("name").alias("segment"),
                                       F.col("id").alias("segment_id")), "segment", "left")
            .select(ids.alias("id"), "name", "segment_id"))

    def _order_key(self) -> Column:
        return F.coalesce(F.col("order_id"),
                          surrogate_key(F.lit("order"), F.lit(self.batch), F.col("seq")))

    def write_orders(self) -> None:
        self._derive()
        acc = self.accepted
        customer = F.coalesce(F.col("customer_id"),
                              surrogate_key(F.lit("customer"), F.lit(self.batch), F.col("seq")))
        ship = self._ids_of("ship_mode", "ship_mode", "ship_mode_id")
        city = self._ids_of("city", "city", "city_id")
        headers = (acc.withColumn("id", self._order_key())
                   .withColumn("customer_id", customer)
                   .join(ship, "ship_mode", "left").join(city, "city", "left"))
        self.writer.append("order_headers", headers.select(
            "id", "order_date", "ship_date", "ship_mode_id", "customer_id", "city_id"))
        # New products are read back from this attempt's own append when it was made.
        added = (self.writer.read("shop_products").select("name", "id")
                 if getattr(self, "products_written", False)
                 else self.new_product_rows.select(
                     "name", surrogate_key(F.lit("product"), F.col("name")).alias("id")))
        product_ids = (self.products.groupBy("name").agg(F.min("id").alias("product_id"))
                       .unionByName(added.withColumnRenamed("id", "product_id")))
        lines = (request_items(acc).withColumn("order_id", self._order_key())
                 .join(product_ids.withColumnRenamed("name", "product"), "product", "left"))
        self.writer.append("order_products", lines.select(
            surrogate_key(F.lit("line"), F.col("order_id"), F.col("position")).alias("id"),
            "order_id", "product_id", "quantity", "sales",
            F.coalesce(F.col("discount"), F.lit(0.0)).alias("discount"), "profit",
            "shipping_cost"))

    def write_rejects(self) -> None:
        self.writer.append("rejected_requests",
                           self.checked.where(~F.col("accepted")).select("seq", "order_id",
                                                                         "reasons"))

    def summaries(self) -> DataFrame:
        customers = (read_table(self.spark, self.store.base_root, "shop_customers")
                     if self.as_one_load else self.customers)
        return order_summaries(self.accepted, customers)

    STEPS = ("dimensions", "products", "customers", "orders", "rejects")

    def run(self, steps: tuple[str, ...] = STEPS) -> DataFrame:
        """Validate, write the additions of ``steps``, record the load.

        Returns the per-request summaries of the loaded orders.
        """
        self.check()
        for step in steps:
            getattr(self, f"write_{step}")()
        self.summaries().write.parquet(self.writer.folder("load_summaries"))
        self.writer.commit()
        return self.spark.read.parquet(self.writer.folder("load_summaries"))


def load_batch(spark: SparkSession, base_root: str, store_dir: str,
               requests: DataFrame, batch: int | None = None,
               steps: tuple[str, ...] = OrderLoad.STEPS) -> OrderLoad:
    """Load ``requests`` as the next batch (or as ``batch``) of the store."""
    store = OrderStore(spark, base_root, store_dir)
    load = OrderLoad(store, requests, batch or store.next_batch())
    load.run(steps)
    return load


def _fresh_load(spark: SparkSession, root: str, out_dir: str | None,
                steps: tuple[str, ...]) -> OrderLoad:
    out = out_dir or new_output_dir(spark, "order_store")
    return load_batch(spark, root, out, read_table(spark, root, "order_requests"),
                      steps=steps)


# ---------------------------------------------------------------------------
# Named jobs: each loads the requests of ``root`` into a new store and returns one
# view of what the load added.
# ---------------------------------------------------------------------------

def ingest_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every request of ``root``; one summary row per accepted request."""
    out = out_dir or new_output_dir(spark, "order_store")
    store = OrderStore(spark, root, out)
    load = OrderLoad(store, read_table(spark, root, "order_requests"), store.next_batch())
    return load.run().select("seq", F.col("order_id"), "order_date", "customer_name", "city",
                             "lines", "total_sales", "total_profit")


def resolve_named_dimensions(spark: SparkSession, root: str,
                             out_dir: str | None = None) -> DataFrame:
    """Market, segment and ship-mode names the load adds, with their first seq and id."""
    load = _fresh_load(spark, root, out_dir, ("dimensions",))
    return new_named_dimensions(load.accepted, load.dims, load.new_rows)


def resolve_geography(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Countries, states and cities the load adds, with parent and postal code."""
    load = _fresh_load(spark, root, out_dir, ("dimensions",))
    return new_geography(load.accepted, load.dims, load.new_rows)


def resolve_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Customers the load creates (customer_id null where the load generates one)."""
    load = _fresh_load(spark, root, out_dir, ("dimensions", "customers"))
    return new_customers(load.accepted, load.customers)


def load_product_hierarchy(spark: SparkSession, root: str,
                           out_dir: str | None = None) -> DataFrame:
    """Categories, sub-categories and products the load adds."""
    load = _fresh_load(spark, root, out_dir, ("dimensions", "products"))
    return new_product_hierarchy(request_items(load.accepted), load.dims, load.products,
                                 new_rows=load.new_rows)


def load_order_headers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One header per accepted request, with the names its keys resolve to."""
    load = _fresh_load(spark, root, out_dir, ("dimensions", "products", "customers",
                                              "orders"))
    return load.accepted.select("seq", "order_id", "order_date", "ship_date", "customer_id",
                                "ship_mode", "city")


def load_order_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One line per item of accepted requests; a missing discount is stored as 0."""
    load = _fresh_load(spark, root, out_dir, ("dimensions", "products", "customers",
                                              "orders"))
    return order_lines(load.accepted)


def explode_request_items(spark: SparkSession, root: str) -> DataFrame:
    """Every item of every request as a row, repeated items kept, nothing validated."""
    return request_items(read_table(spark, root, "order_requests"))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The repeatable id of every (kind, name) the requests mention.

    Sub-categories are keyed by their name and category name joined with '|'.
    """
    requests = read_table(spark, root, "order_requests")
    columns = ["market", "country", "state", "city", "segment", "ship_mode"]
    from_columns = requests.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in columns])).alias("u"))
    items = request_items(requests)
    from_items = items.select(F.explode(F.array(
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("name")),
        F.struct(F.lit("product").alias("kind"), F.col("product").alias("name")),
        F.struct(F.lit("sub_category").alias("kind"),
                 F.concat(F.col("sub_category"), F.lit("|"), F.col("category")).alias("name"))
    )).alias("u"))
    return (from_columns.unionByName(from_items).select("u.kind", "u.name")
            .where(F.col("name").isNotNull()).distinct()
            .withColumn("id", surrogate_key(F.col("kind"), F.col("name"))))


def lookup_dimension_ids(spark: SparkSession, root: str) -> DataFrame:
    """For each (kind, name) the requests use: how many lookups match, and the id if one."""
    requests = read_table(spark, root, "order_requests")
    dims = read_table(spark, root, "dim_names")
    columns = ["market", "country", "state", "city", "segment", "ship_mode"]
    used = requests.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in columns])).alias("u"))
    items = request_items(requests)
    used_items = items.select(F.explode(F.array(
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("name")),
        F.struct(F.lit("sub_category").alias("kind"), F.col("sub_category").alias("name"))
    )).alias("u"))
    names = (used.unionByName(used_items).select("u.kind", "u.name")
             .where(F.col("name").isNotNull()).distinct())
    matches = dims.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("matches"),
                                               F.min("id").alias("_id"))
    return (names.join(matches, ["kind", "name"], "left")
            .select("kind", "name", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                    F.when(F.col("matches") == 1, F.col("_id")).alias("id")))


# ---------------------------------------------------------------------------
# Expected-result SQL: the validation rules restated over the stored tables.
# ---------------------------------------------------------------------------

CHECKED_REQUESTS_SQL = """
WITH it AS (
  SELECT r.seq, u.i AS i FROM order_requests r, UNNEST(r.items) AS u(i)),
item_flags AS (
  SELECT seq,
    bool_or(i IS NULL OR i.category IS NULL OR i.sub_category IS NULL OR i.product IS NULL
            OR i.quantity IS NULL OR i.sales IS NULL OR i.shipping_cost IS NULL) AS miss,
    bool_or(i.quantity < 0) AS qty,
    bool_or(i.discount > 90) AS disc,
    bool_or(length(i.category) > 100 OR length(i.sub_category) > 100
            OR length(i.product) > 100) AS long_item
  FROM it GROUP BY seq),
conflicts AS (
  SELECT DISTINCT seq FROM (
    SELECT seq, i.product AS p FROM it
    WHERE i.product IS NOT NULL AND i.product NOT IN (SELECT name FROM shop_products)
    GROUP BY seq, i.product
    HAVING COUNT(DISTINCT [i.category, i.sub_category]) > 1)),
base AS (
  SELECT r.seq, r.order_id,
    COALESCE(f.disc, false) AS disc,
    (r.order_date IS NULL OR r.ship_mode IS NULL OR r.segment IS NULL OR r.market IS NULL
     OR r.country IS NULL OR r.state IS NULL OR r.city IS NULL OR COALESCE(f.miss, false)
     OR (r.customer_name IS NULL AND (r.customer_id IS NULL OR r.customer_id NOT IN
                                      (SELECT id FROM shop_customers)))) AS miss,
    (r.items IS NULL OR len(r.items) = 0) AS no_items,
    COALESCE(r.order_id IN (SELECT id FROM order_headers), false) AS exist,
    r.seq IN (SELECT seq FROM conflicts) AS conflict,
    COALESCE(f.qty, false) AS qty,
    (COALESCE(length(r.customer_name) > 100, false) OR COALESCE(length(r.ship_mode) > 100, false)
     OR COALESCE(length(r.segment) > 100, false) OR COALESCE(length(r.market) > 100, false)
     OR COALESCE(length(r.country) > 100, false) OR COALESCE(length(r.state) > 100, false)
     OR COALESCE(length(r.city) > 100, false) OR COALESCE(length(r.postal_code) > 20, false)
     OR COALESCE(f.long_item, false)) AS too_long
  FROM order_requests r LEFT JOIN item_flags f ON f.seq = r.seq),
clean AS (
  SELECT *, NOT (disc OR miss OR no_items OR exist OR conflict OR qty OR too_long) AS ok
  FROM base),
flagged AS (
  SELECT c.*, (c.order_id IS NOT NULL AND EXISTS (
      SELECT 1 FROM clean o WHERE o.order_id = c.order_id AND o.seq < c.seq AND o.ok)) AS dup
  FROM clean c)
SELECT seq, order_id,
  list_filter([CASE WHEN disc THEN 'discount' END, CASE WHEN dup THEN 'duplicate_order' END,
               CASE WHEN miss THEN 'missing' END, CASE WHEN no_items THEN 'no_items' END,
               CASE WHEN exist THEN 'order_exists' END,
               CASE WHEN conflict THEN 'product_conflict' END,
               CASE WHEN qty THEN 'quantity' END, CASE WHEN too_long THEN 'too_long' END],
              lambda x: x IS NOT NULL) AS reasons
FROM flagged
"""

VALIDATE_ORDER_REQUESTS_SQL = ("WITH v AS (" + CHECKED_REQUESTS_SQL + ")\n"
                               "SELECT seq, order_id, len(reasons) = 0 AS accepted, reasons "
                               "FROM v")

REJECTION_COUNTS_SQL = ("WITH v AS (" + CHECKED_REQUESTS_SQL + ")\n"
                        "SELECT reason, COUNT(*) AS requests FROM ("
                        "SELECT UNNEST(CASE WHEN len(reasons) = 0 THEN ['accepted'] "
                        "ELSE reasons END) AS reason FROM v) GROUP BY reason")

_ACCEPTED_SQL = ("WITH v AS (" + CHECKED_REQUESTS_SQL + "),\n"
                 "acc AS (SELECT r.* FROM order_requests r JOIN v ON v.seq = r.seq "
                 "WHERE len(v.reasons) = 0)\n")

LOAD_ORDER_HEADERS_SQL = _ACCEPTED_SQL + (
    "SELECT seq, order_id, order_date, ship_date, customer_id, ship_mode, city FROM acc")

EXPLODE_REQUEST_ITEMS_SQL = """
WITH u AS (SELECT seq, order_id, items,
                  UNNEST(generate_series(1, len(items))) AS pos FROM order_requests),
v AS (SELECT seq, order_id, pos, items[pos] AS i FROM u)
SELECT seq, order_id, CAST(pos - 1 AS INTEGER) AS position, i.category, i.sub_category,
       i.product, i.quantity, i.discount, i.sales, i.profit, i.shipping_cost
FROM v
"""

LOAD_ORDER_LINES_SQL = _ACCEPTED_SQL + """
,
u AS (SELECT *, UNNEST(generate_series(1, len(items))) AS pos FROM acc),
w AS (SELECT *, items[pos] AS i FROM u)
SELECT seq, CAST(pos - 1 AS INTEGER) AS position, order_id, order_date, ship_date,
       customer_id, city, ship_mode, i.product, i.quantity,
       COALESCE(i.discount, 0.0) AS discount, i.sales, i.profit, i.shipping_cost
FROM w
"""

RESOLVE_NAMED_DIMENSIONS_SQL = _ACCEPTED_SQL + """,
used AS (
  SELECT 'market' AS kind, market AS name, seq FROM acc
  UNION ALL SELECT 'segment', segment, seq FROM acc
  UNION ALL SELECT 'ship_mode', ship_mode, seq FROM acc)
SELECT kind, name, MIN(seq) AS first_seq FROM used u
WHERE name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_names d WHERE d.kind = u.kind AND d.name = u.name)
GROUP BY kind, name
"""

RESOLVE_GEOGRAPHY_SQL = _ACCEPTED_SQL + """,
used AS (
  SELECT 'country' AS kind, country AS name, market AS parent_name,
         CAST(NULL AS VARCHAR) AS postal_code, seq FROM acc
  UNION ALL SELECT 'state', state, country, NULL, seq FROM acc
  UNION ALL SELECT 'city', city, state, postal_code, seq FROM acc)
SELECT kind, name, arg_min(parent_name, seq) AS parent_name,
       arg_min(postal_code, seq) AS postal_code, MIN(seq) AS first_seq
FROM used u
WHERE name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_names d WHERE d.kind = u.kind AND d.name = u.name)
GROUP BY kind, name
"""

RESOLVE_CUSTOMERS_SQL = _ACCEPTED_SQL + """
SELECT seq AS first_seq, customer_id, customer_name AS name, segment FROM acc
WHERE customer_id IS NULL
UNION ALL
SELECT MIN(seq), customer_id, arg_min(customer_name, seq), arg_min(segment, seq) FROM acc
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers)
GROUP BY customer_id
"""

LOAD_PRODUCT_HIERARCHY_SQL = _ACCEPTED_SQL + """,
u AS (SELECT seq, items, UNNEST(generate_series(1, len(items))) AS pos FROM acc),
it AS (SELECT seq, pos, items[pos].category AS category,
              items[pos].sub_category AS sub_category, items[pos].product AS product FROM u),
stored_subs AS (
  SELECT s.name AS sub_category, c.name AS category FROM dim_names s
  JOIN dim_names c ON c.id = s.parent_id AND c.kind = 'category'
  WHERE s.kind = 'sub_category')
SELECT 'category' AS kind, category AS name, CAST(NULL AS VARCHAR) AS sub_category,
       CAST(NULL AS VARCHAR) AS category, MIN(seq) AS first_seq
FROM it WHERE category IS NOT NULL
  AND category NOT IN (SELECT name FROM dim_names WHERE kind = 'category')
GROUP BY category
UNION ALL
SELECT 'sub_category', sub_category, NULL, category, MIN(seq) FROM it
WHERE sub_category IS NOT NULL AND category IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_subs s
                  WHERE s.sub_category = it.sub_category AND s.category = it.category)
GROUP BY sub_category, category
UNION ALL
SELECT 'product', product, arg_min(sub_category, seq * 100000 + pos),
       arg_min(category, seq * 100000 + pos), MIN(seq)
FROM it WHERE product IS NOT NULL AND product NOT IN (SELECT name FROM shop_products)
GROUP BY product
"""

INGEST_ORDERS_SQL = _ACCEPTED_SQL + """
SELECT a.seq, a.order_id, a.order_date, COALESCE(c.name, a.customer_name) AS customer_name,
       a.city, CAST(len(a.items) AS INTEGER) AS lines,
       CAST(list_sum(list_transform(a.items, lambda x: CAST(x.sales AS DECIMAL(38,10))))
            AS DOUBLE) AS total_sales,
       CAST(list_sum(list_transform(a.items, lambda x: CAST(x.profit AS DECIMAL(38,10))))
            AS DOUBLE) AS total_profit
FROM acc a LEFT JOIN shop_customers c ON c.id = a.customer_id
"""

LOOKUP_DIMENSION_IDS_SQL = """
WITH used AS (
  SELECT 'market' AS kind, market AS name FROM order_requests
  UNION SELECT 'country', country FROM order_requests
  UNION SELECT 'state', state FROM order_requests
  UNION SELECT 'city', city FROM order_requests
  UNION SELECT 'segment', segment FROM order_requests
  UNION SELECT 'ship_mode', ship_mode FROM order_requests
  UNION SELECT 'category', u.i.category FROM order_requests, UNNEST(items) AS u(i)
  UNION SELECT 'sub_category', u.i.sub_category FROM order_requests, UNNEST(items) AS u(i)),
m AS (SELECT kind, name, COUNT(*) AS matches, MIN(id) AS id FROM dim_names GROUP BY kind, name)
SELECT u.kind, u.name, COALESCE(m.matches, 0) AS matches,
       CASE WHEN m.matches = 1 THEN m.id END AS id
FROM used u LEFT JOIN m ON m.kind = u.kind AND m.name = u.name
WHERE u.name IS NOT NULL
"""

# Per-month totals of accepted requests, as the monthly stream keeps them.
MONTHLY_REQUEST_SALES_SQL = _ACCEPTED_SQL + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS requests,
       SUM(len(items)) AS items,
       CAST(SUM(list_sum(list_transform(items, lambda x: CAST(x.sales AS DECIMAL(38,10)))))
            AS DOUBLE) AS sales
FROM acc GROUP BY 1
"""

"""Column layout of the wide sales table and of the star built from it.

The wide table is one row per sale line with 50 columns; ``id`` is the load's
own row id and every other column is nullable.  The dimension groups below
name which wide columns each dimension carries and under which key.
"""

from __future__ import annotations


# The wide sales layout, in file order: (column name, Spark SQL type).
WIDE_LAYOUT: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "decimal(10,2)"),
    ("product_quantity", "int"),
    ("sale_date", "string"),
    ("sale_customer_id", "int"),
    ("sale_seller_id", "int"),
    ("sale_product_id", "int"),
    ("sale_quantity", "int"),
    ("sale_total_price", "decimal(12,2)"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "decimal(10,2)"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "decimal(3,1)"),
    ("product_reviews", "int"),
    ("product_release_date", "string"),
    ("product_expiry_date", "string"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
]

WIDE_COLUMNS: list[str] = [name for name, _ in WIDE_LAYOUT]
# The 49 business columns: everything but the load's row id.
SALE_COLUMNS: list[str] = WIDE_COLUMNS[1:]
WIDE_TYPES: dict[str, str] = dict(WIDE_LAYOUT)


# Natural key of each dimension in the wide table, its key name in the star
# and the attribute columns it keeps.  Customer, seller and product keys are
# the sale's own ids; store and supplier are keyed by two text columns and get
# a surrogate id.
DIMENSIONS: dict[str, dict] = {
    "customer": {
        "table": "dim_customer",
        "wide_key": ["sale_customer_id"],
        "id": "customer_id",
        "attributes": [
            "customer_first_name",
            "customer_last_name",
            "customer_age",
            "customer_email",
            "customer_country",
            "customer_postal_code",
            "customer_pet_type",
            "customer_pet_name",
            "customer_pet_breed",
        ],
    },
    "seller": {
        "table": "dim_seller",
        "wide_key": ["sale_seller_id"],
        "id": "seller_id",
        "attributes": [
            "seller_first_name",
            "seller_last_name",
            "seller_email",
            "seller_country",
            "seller_postal_code",
        ],
    },
    "product": {
        "table": "dim_product",
        "wide_key": ["sale_product_id"],
        "id": "product_id",
        "attributes": [
            "product_name",
            "product_category",
            "product_price",
            "product_quantity",
            "pet_category",
            "product_weight",
            "product_color",
            "product_size",
            "product_brand",
            "product_material",
            "product_description",
            "product_rating",
            "product_reviews",
            "product_release_date",
            "product_expiry_date",
        ],
    },
    "store": {
        "table": "dim_store",
        "wide_key": ["store_name", "store_city"],
        "id": "store_id",
        "attributes": [
            "store_location",
            "store_state",
            "store_country",
            "store_phone",
            "store_email",
        ],
    },
    "supplier": {
        "table": "dim_supplier",
        "wide_key": ["supplier_name", "supplier_email"],
        "id": "supplier_id",
        "attributes": [
            "supplier_contact",
            "supplier_phone",
            "supplier_address",
            "supplier_city",
            "supplier_country",
        ],
    },
}

# What the wide table knows about a buyer as a person; their country stays with the sales figures.
CUSTOMER_PERSONAL: list[str] = [c for c in DIMENSIONS["customer"]["attributes"] if c != "customer_country"]

STAR_TABLES: list[str] = [
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "fact_sales",
]

"""Domain vocabularies. Operators use them as default arguments, so callers can override them."""

# Product keywords tracked by the reports. Ranking ties are broken by this order.
PRODUCTS = (
    "Paracetamol",
    "Ibuprofen",
    "Amoxicillin",
    "Vitamin",
    "Omega",
    "Lotion",
    "Shampoo",
    "Cream",
    "Serum",
    "Antibiotic",
    "Painkiller",
    "Multivitamin",
)

# Subset of product keywords counted after a load.
LOAD_KEYWORDS = PRODUCTS[:7]

# Channel types and the channel name substrings that identify them. The first match wins.
CHANNEL_TYPES = {
    "Medical": ("chemed", "medical"),
    "Cosmetics": ("lobelia", "cosmetic"),
    "Pharmaceutical": ("tikvah", "pharma"),
}
OTHER_CHANNEL_TYPE = "Other"

# Content categories and the text substrings that identify them. The first match wins.
CONTENT_CATEGORIES = {
    "Pricing": ("price", "birr", "etb"),
    "Availability": ("available", "stock"),
    "New Product": ("new", "arrival"),
    "Promotion": ("discount", "sale", "promo"),
}
GENERAL_CONTENT = "General"

# Currency suffixes that mark the preceding number as a price.
CURRENCIES = ("birr", "etb")

# Stock status phrases. Negative phrases contain positive ones, so they are matched first.
STOCK_STATES = {
    "out": ("out of stock", "sold out", "not available", "unavailable"),
    "in": ("in stock", "available"),
}

# Detector classes that determine an image's category and medical flag.
PERSON_CLASSES = ("person",)
PRODUCT_CLASSES = ("bottle", "box", "package", "container")
MEDICAL_CLASSES = (
    "pill",
    "capsule",
    "tablet",
    "bottle",
    "syringe",
    "bandage",
    "glove",
    "mask",
)

# Image categories and their labels in the image fact table.
IMAGE_CATEGORIES = {
    "promotional": "Promotional (Person + Product)",
    "product_display": "Product Display",
    "lifestyle": "Lifestyle (Person Only)",
    "other": "Other",
}

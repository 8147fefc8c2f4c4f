"""Column names and constants shared across the library."""

CONSUMER = 0
BUSINESS = 1
CLASS_NAMES = {CONSUMER: "Consumer", BUSINESS: "Business proxy"}
SEGMENT_NAMES = {CONSUMER: "Consumer", BUSINESS: "Known business"}

SEED = 42
DECISION_THRESHOLD = 0.5

CARD_COL = "card_number"
CARD_KEYS = (CARD_COL, "label")
AMOUNT_COL = "transaction_amount_kzt"
PROPENSITY_COL = "business_propensity_score"

# Maps each distinct-count feature to the payment column whose values it counts.
DISTINCT_FEATURES = {
    "active_days": "transaction_date",
    "unique_merchants": "merchant_id",
    "unique_mcc": "mcc",
    "unique_tx_countries": "country",
    "unique_merchant_countries": "merchant_country",
}

# Maps each ratio feature to the payment flag that it averages.
RATIO_FEATURES = {
    "online_ratio": "is_online",
    "pos_ratio": "is_pos",
    "tokenized_ratio": "tokenized",
    "recurring_ratio": "is_recurring",
    "recurring_capable_ratio": "recurring_capable",
    "foreign_ratio": "is_foreign",
    "business_mcc_ratio": "is_business_mcc",
    "advertising_ratio": "is_advertising",
    "software_ratio": "is_software",
    "subscription_tools_ratio": "is_subscription_tools",
    "cloud_digital_ratio": "is_cloud_digital",
    "weekend_ratio": "is_weekend",
    "workhour_ratio": "is_workhour",
    "night_ratio": "is_night",
}

VOLUME_FEATURES = (
    "tx_count",
    "total_amount",
    "mean_amount",
    "median_amount",
    "std_amount",
    "p90_amount",
    "max_amount",
)

STABILITY_FEATURES = (
    "active_months",
    "avg_monthly_amount",
    "std_monthly_amount",
    "std_monthly_tx",
    "avg_monthly_tx",
    "monthly_amount_cv",
    "monthly_tx_cv",
)

# The 35 features of a card profile, in the column order of the profile table.
FEATURES = (
    *VOLUME_FEATURES,
    *DISTINCT_FEATURES,
    *RATIO_FEATURES,
    "tx_per_active_day",
    "amount_cv",
    *STABILITY_FEATURES,
)

FEATURE_FAMILIES = {
    "volume": (*VOLUME_FEATURES, "amount_cv"),
    "activity": ("active_days", "tx_per_active_day"),
    "diversity": (
        "unique_merchants",
        "unique_mcc",
        "unique_tx_countries",
        "unique_merchant_countries",
    ),
    "channel": ("online_ratio", "pos_ratio", "tokenized_ratio"),
    "recurrence": ("recurring_ratio", "recurring_capable_ratio"),
    "geography": ("foreign_ratio",),
    "category": (
        "business_mcc_ratio",
        "advertising_ratio",
        "software_ratio",
        "subscription_tools_ratio",
        "cloud_digital_ratio",
    ),
    "timing": ("weekend_ratio", "workhour_ratio", "night_ratio"),
    "stability": STABILITY_FEATURES,
}

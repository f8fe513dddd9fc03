"""Published table specs. Downstream consumers depend on these exact names and headers, including misspellings."""

from placeflow.storage.published import SheetSpec

SCHOOLS = SheetSpec(
    "Schools",
    {
        "School": "school",
        "City": "city",
        "Category": "category",
        "Website": "website",
        "Description": "description",
        "Verification Status": "verification_status",
        "Address": "address",
        "Phone": "phone",
    },
)
MISSING_DATA_REPORT = SheetSpec(
    "Missing Data Report",
    {
        "Location": "location_name",
        "School Name": "school_name",
        "Missing Field(s)": "missing_fields",
        "Reason": "reason",
    },
)

_SHOP_COLUMNS = {"Shop Name": "shop_name", "Shop Code": "place_id"}
_ITEM_COLUMNS = {"Name": "item_name", "Description": "description", "Price": "price"}
MENU_DATA = SheetSpec(
    "menu_data",
    {"Shop Name": "shop_name", "Shop Code (Place Id)": "place_id", **_ITEM_COLUMNS},
)
ORDERING_LINKS = SheetSpec(
    "ordering_links",
    {
        **_SHOP_COLUMNS,
        "Uber Eats Link": "ubereats_link",
        "DoorDash Link": "doordash_link",
    },
)
MISSING_REPORT = SheetSpec(
    "missing_report",
    {
        "Shop Name": "shop_name",
        "Shop Code": "shop_code",
        "Place ID": "place_id",
        "Failure Reason": "failure_reason",
    },
)
MENU_SHEET = SheetSpec("Menu Sheet", {**_SHOP_COLUMNS, **_ITEM_COLUMNS})
LINKS_SHEET = SheetSpec(
    "External Shop Links Sheet",
    {
        **_SHOP_COLUMNS,
        "Ubareats Links": "ubereats_link",
        "Doordash Links": "doordash_link",
    },
)

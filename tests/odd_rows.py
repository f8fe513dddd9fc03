"""A small edge-case dataset. All names, phone numbers and malformed files are synthetic test data."""

import json
from itertools import count
from urllib.parse import quote_plus

from tests.support import at, make_capture, write_tables, make_zip

PLATFORM_RULES = [
    {
        "platform": "ubereats",
        "domain_name": "ubereats.example",
        "markers": ["/store/", None, "/brand/"],
    },
    {"platform": "doordash", "domain_name": "doordash.example", "markers": ["/store/"]},
    {
        "platform": "grubhub",
        "domain_name": "grubhub.example",
        "markers": ["/restaurant/"],
    },
]
UBEREATS_URL = "https://ubereats.example/store/"
DOORDASH_URL = "https://doordash.example/store/"
GRUBHUB_URL = "https://grubhub.example/restaurant/"


def write_edge_case_tables(data_dir):
    return write_tables(
        data_dir,
        locations=[
            {"loc_pos": position, "location_name": name}
            for position, name in enumerate(TOWNS)
        ],
        map_responses=map_responses(),
        curated_schools=add_row_positions("row_pos", CURATED_SCHOOLS),
        curated_report=add_row_positions(
            "row_pos", [dict(zip(REPORT_FIELDS, entry)) for entry in CURATED_REPORT]
        ),
        place_archives=[
            {"archive_name": name, "received_at": at(0), "zip_bytes": data}
            for name, data in ARCHIVES.items()
        ],
        place_rows=add_row_positions("row_pos", PLACE_ROWS),
        search_pages=search_pages(),
        site_pages=site_pages(),
        link_probes=link_probes(),
        link_reviews=add_row_positions("review_id", LINK_REVIEWS),
        platform_rules=PLATFORM_RULES,
        name_overrides=NAME_OVERRIDES,
    )


def add_row_positions(column, rows):
    return [{column: position, **row} for position, row in enumerate(rows)]


def log(*entries):
    """Build captures with sequential IDs, duplicate every fifth one, and return them in reverse order."""
    rows = [
        make_capture(capture_id, url, body, **kwargs)
        for capture_id, (url, body, kwargs) in zip(count(1), entries)
    ]
    return (rows + rows[::5])[::-1]


def make_log_entry(url, body=None, **kwargs):
    return url, body, kwargs


def geocoded(name, body, **kwargs):
    return make_log_entry(
        f"https://geocoder.example/search.php?q={name}&format=jsonv2", body, **kwargs
    )


def make_area_entry(osm_id, content, **kwargs):
    body = content if isinstance(content, str) else json.dumps({"elements": content})
    return make_log_entry(
        "https://areas.example/api",
        body,
        method="POST",
        request=f"x;area({osm_id + 3600000000});area(1)",
        **kwargs,
    )


def school(element_id, name, lat_offset=0.0, lon_offset=0.0, **tags):
    tags = {"amenity": "school", "name": name} | {
        key.replace("_", ":"): value for key, value in tags.items()
    }
    return {
        "type": "node",
        "id": element_id,
        "lat": 40 + lat_offset,
        "lon": -70 + lon_offset,
        "tags": tags,
    }


TOWNS = [
    "Elm & Oak",
    "Elm & Oak ",
    "Elm & Oak",
    "Dozen",
    "Unasked",
    "Cut",
    "Nowhere",
    "Junk",
    "Unmapped",
    "Busy",
    "Bare",
]
ELM = [
    school(
        1,
        "Elm High School",
        website="elm.example",
        phone="1",
        addr_housenumber="12",
        addr_street="Elm St",
    ),
    school(2, "Private High School", 0.001, contact_phone="2"),
    school(3, "Republic Institute", phone="", contact_phone="3", addr_city=""),
    school(4, " ", addr_city=None, description=None),
    school(5, "elm high school\u3000", 0.0017),
    school(6, "ELM HIGH SCHOOL", 0.0034),
    school(7, "Elm High School", 0.1, addr_city="Far"),
    school(8, ""),
    school(9, "Playgroup", amenity="kindergarten"),
    school(10, "Outline") | {"type": "area"},
    {
        "type": "way",
        "id": 2**40,
        "center": {"lat": 0, "lon": 179.9999},
        "tags": {"amenity": "school", "name": "Dateline"},
    },
    {"type": "relation", "tags": {"amenity": "school", "name": "Unplaced"}},
    {"type": "node", "id": 1},
]


def map_responses():
    return log(
        geocoded("Elm & Oak", '[{"osm_id": 99}]', seconds=2),
        geocoded("Elm & Oak", '[{"osm_id": 7}, {"osm_id": 9}]', status=203),
        geocoded("Elm & Oak ", '[{"osm_id": "007"}]'),
        geocoded("Dozen", '[{"osm_id": 8}]'),
        geocoded("Cut", '[{"osm_id": 7}]'),
        geocoded("Cut", '[{"osm_id": 7}] and more'),
        geocoded("Nowhere", "[]"),
        geocoded("Junk", '[{"osm_id": 7.0}, {"osm_id": 7}]'),
        geocoded("Unmapped", '[{"osm_id": 10}]'),
        geocoded("Busy", '[{"osm_id": 11}]'),
        geocoded("Bare", '[{"osm_id": 12}]'),
        make_area_entry(
            7,
            [
                school(1, "Old Name", phone="1"),
                school(20, "Closed"),
                ELM[1] | {"lat": 1},
            ],
        ),
        make_area_entry(7, '{"remark": "timeout"}'),
        make_area_entry(7, ELM),
        make_area_entry(
            8,
            [school(index, f"School {max(index, 1)}", 1, index) for index in range(12)],
        ),
        make_area_entry(11, ELM[:1]),
        make_area_entry(11, '{"elements": [{"type": "node", "id": 1}'),
        make_area_entry(12, []),
    )


CURATED_SCHOOLS = [
    {
        "school": "Elm High School",
        "city": "Elm & Oak",
        "category": "Schools",
        "website": "N/A",
        "address": 'a "b",\nc',
    },
    {
        "school": "Elm High School",
        "city": "Elm & Oak",
        "category": "Public Schools",
        "phone": "9",
    },
    {
        "school": "Kept Academy",
        "city": None,
        "category": "Private Schools",
        "website": UBEREATS_URL + "a",
    },
    {},
    {"school": "", "city": "", "phone": "5"},
    {"school": "123", "category": "public schools", "website": "httpd.example"},
]
REPORT_FIELDS = ("location_name", "school_name", "missing_fields", "reason")
CURATED_REPORT = [
    ("Nowhere", "N/A", "All", "Asked by hand"),
    ("Dozen", "N/A", "All", None),
    ("Elm & Oak", "Elm High School", "Website, Phone", "x"),
    ("Elm & Oak", "Private High School", "Website", "x"),
    ("Elm & Oak", "Private High School", "Website", "y"),
    ("Elm & Oak", "Elm High School", "Phone, ", "x"),
    ("Elm & Oak", "Elm High School", None, "x"),
    ("Elm & Oak", None, "Phone", "x"),
    (None, None, None, None),
]

ARCHIVES = {
    "b.zip": make_zip(
        {"x.csv": "place_id,name,city\np1,Second,B\n007,Bond,NA\n,No Id,B\n7,Seven\n"}
    ),
    "a b%41+é.zip": make_zip(
        {
            "d/e/x.csv": "\ufeffPlaceID,name,city_name,seating_capacity,website\r\n\r\n"
            '" p1 ",Lost,"First, ""A""\n",40,a.example\r\n',
            "lines.json": '{"place_id": 1.50, "name": "A", "name": "B"}\n\n'
            '{"name": null, "x": [1, {"y": "\\u00e9 z"}], "o": true}\n',
            "array.jsonl": '\ufeff \n[{"placeid": "p2", "Name": "Zest Bar", "address": "nan"}, {}]',
            "bad line.jsonl": '{"place_id": "p3", "name": "C"}\n{"place_id": ',
            "numbers.json": "[1, 2]",
            "none.json": "[]",
            "wide.csv": "place_id,name\np4,D,extra\n",
            "open.csv": 'place_id,name\np5,"E\n',
            "latin.csv": "place_id,name\np6,Café\n".encode("latin-1"),
            "spaced.csv": "Place ID,Name\np7,F\n",
            "bare.csv": "place_id,name\n",
            "empty.csv": "",
            "X.CSV": "place_id,name\np8,G\n",
            "inner.zip": make_zip({"x.csv": "place_id,name\np9,H\n"}),
        }
    ),
    "checksum.zip": make_zip(
        {"ok.csv": "place_id,name\nq1,I\n", "bad.csv": "place_id,name\nq2,J\n"}
    ).replace(b"q2,J", b"q2,K"),
    "empty.zip": b"",
    "no data.zip": make_zip({"notes.txt": "nothing"}),
    "_z.zip": make_zip({"x.csv": "place_id,name\np1,\n", "y.csv": ""}),
    ".z.zip": b"hidden and no archive",
    "text.zip": b"not an archive",
    "upper.ZIP": make_zip({"x.csv": "place_id,name\nq3,L\n"}),
}


def place(place_id, name, website=None, coordinates=(None, None), **overrides):
    row = {
        "place_id": place_id,
        "shop_name": name,
        "website": website,
        "city": "Elm",
        "state_code": "QA",
        "exported_at": at(500),
    }
    return row | dict(zip(("latitude", "longitude"), coordinates)) | overrides


PLACE_ROWS = [
    place("a", " nan "),
    place(
        "\u3000a\n", "A&B *~é", "a.example", (40, -70), phone="555-0100", address="nan"
    ),
    place("a", "Other", "later.example", address="1 Elm St", exported_at=at(1)),
    place(
        "A",
        "a&b *~e",
        "a.example",
        (40.0005, -70),
        phone="(555) 0100",
        address="2 Oak St",
        exported_at=at(3),
    ),
    place(
        "b",
        "A&B *~E",
        "HTTP://WWW.A.example/?x",
        (40, -70),
        address="2 OAK ST",
        city="ELM",
        state_code=None,
    ),
    place("007", "Fallback", "http://fallback.example", (0, -179.9999), phone="12345"),
    place("7", "Fallbacks", "http://lost.example", (0, 179.9999), phone="12345"),
    place("flat", "Flat", "http://flat.example/x/y", (90, 10), city=None),
    place("pole", "Flap", "httpcafe.example", (90, -120)),
    place("empty", "Empty", "http://empty.example", (0, 0)),
    place("broken", "Empty", "http://broken.example", (0, 0)),
    place("zest", "ZEST 100%", "a.example", (-70, 400)),
    place("hundred", "100% Juice", "a.example", (float("nan"), 1)),
    place(None, "No Id"),
]
NAME_OVERRIDES = [
    {"rule_pos": 3, "needle": "100%", "menu": None, "grubhub": GRUBHUB_URL + "juice"},
    {"rule_pos": 1, "needle": "Flat", "ubereats": UBEREATS_URL + "never"},
    {
        "rule_pos": 2,
        "needle": "zest",
        "menu": [{"name": "Tea", "price": "5.5"}, None, {"name": "Tea"}],
        "ubereats": UBEREATS_URL + "a",
    },
    {"rule_pos": 4, "needle": "f.at'\\${x}"},
]
LINK_REVIEWS = [
    {"place_id": "a", "url": UBEREATS_URL + "100%", "is_match": True},
    {"place_id": "flat", "url": UBEREATS_URL + "flat-elm", "is_match": True},
    {"place_id": "flat", "url": "", "is_match": None},
    {"place_id": "unknown", "url": UBEREATS_URL, "is_match": False},
]


def search_pages():
    def make_search_entry(query, *hrefs, text="", **kwargs):
        anchors = "".join(
            f'<a class="x result__url" href="{href}">r</a>' for href in hrefs
        )
        return make_log_entry(
            "https://search.example/html/?q=" + quote_plus(query),
            anchors + text,
            **kwargs,
        )

    redirect_url = (
        "//s.example/l/?uddg=&amp;uddg="
        + quote_plus(UBEREATS_URL + "a")
        + "&amp;uddg=x"
    )
    invalid_anchors = f'<a class="result__url_old" href="{UBEREATS_URL}old"></a><a class=result__url></a><!--<a class=result__url>-->'
    return log(
        make_search_entry(
            "A&B *~é  Elm ubereats",
            "/l?uddg=x",
            "https://ubereats.example/near/",
            redirect_url,
            text=invalid_anchors,
        ),
        make_search_entry(
            "A&B *~é  Elm doordash", DOORDASH_URL + "dead", DOORDASH_URL + "alive"
        ),
        make_search_entry(
            "a&b *~e 2 Oak St Elm ubereats",
            text=f"see {DOORDASH_URL}a+b%20c%ff%?x=1&y=2{UBEREATS_URL}hidden {UBEREATS_URL}a",
        ),
        make_search_entry(
            "a&b *~e 2 Oak St Elm doordash",
            "https://doordash.example.evil.test/store/x",
        ),
        make_search_entry("Fallback  Elm ubereats", UBEREATS_URL + "a"),
        make_search_entry("Fallback  Elm ubereats", UBEREATS_URL + "a", status=202),
        make_search_entry("Fallback  Elm grubhub", GRUBHUB_URL + "only"),
        make_search_entry("Fallbacks  Elm ubereats", UBEREATS_URL + "silent"),
        make_search_entry("Fallbacks  Elm doordash", DOORDASH_URL + "refused"),
        make_search_entry("Empty  Elm ubereats"),
        make_log_entry("https://search.example/html/?q=Empty++Elm+doordash"),
        make_log_entry(
            "https://search.example/html/?q=Flat+++doordash",
            status=None,
            error="timeout",
        ),
    )


def link_probes():
    def make_head_entry(url, status, **kwargs):
        return make_log_entry(url, method="HEAD", status=status, **kwargs)

    return log(
        make_head_entry(UBEREATS_URL + "a", 503),
        make_head_entry(UBEREATS_URL + "a", 405, seconds=900),
        make_log_entry(UBEREATS_URL + "a", status=404, seconds=905),
        make_log_entry(UBEREATS_URL + "a", status=None, seconds=905.000001),
        make_head_entry(UBEREATS_URL + "a", 200, seconds=5000),
        make_head_entry(DOORDASH_URL + "dead", 200, seconds=7),
        make_head_entry(DOORDASH_URL + "dead", 204),
        make_log_entry(DOORDASH_URL + "dead", status=204, seconds=7),
        make_head_entry(DOORDASH_URL + "alive", 200),
        make_head_entry(DOORDASH_URL + "a+b c\ufffd%?x=1", 405),
        make_log_entry(DOORDASH_URL + "a+b c\ufffd%?x=1"),
        make_head_entry(UBEREATS_URL + "silent", None, error="reset"),
        make_log_entry(UBEREATS_URL + "silent"),
        make_head_entry(DOORDASH_URL + "refused", 403),
        make_head_entry(GRUBHUB_URL + "only", 200),
        make_log_entry("httpd.example"),
        make_head_entry(GRUBHUB_URL + "a-month-later", 200, seconds=720 * 3600 + 7),
    )


def make_menu_html(*items):
    return "".join(f"<li><b>{name}</b><u>${price}</u></li>" for name, price in items)


def site_pages():
    def make_meta_refresh(target):
        return f'<META content="5" http-equiv=refresh><META HTTP-EQUIV="Refresh" CONTENT="0; URL= \'{target}\'">'

    long_menu = [
        ("Dish 1", 5),
        ("DISH 1", 5),
        *((f"Dish {number}", 5) for number in range(2, 20)),
    ]
    soups = [
        ("Soup", price)
        for price in ("4.50", "4.50", "4.50", "22.50", "22.51", "0.89", "0")
    ]
    edge_case_html = """<p>Latte $4.50</p><li><b>Cake</b><u>&#36;5.5</u></li><li><b>Ox</b><u>$4</u></li><br/></nav>
        <LI><b>Deep</b><i><em><u>$4</u></em></i></LI><p>Kids < 12: $１２<script>x = "</p>$3"</script>
        <!-- was $1,299.00 -->"""
    return log(
        make_log_entry(
            "http://a.example",
            '<a name="menu">Menu</a><a href="/x">Food</a><A HREF=sub/../seafood#top>Fish</A>',
        ),
        make_log_entry(
            "http://a.example/seafood", make_menu_html(("Cod", 9), ("Eel", 7))
        ),
        make_log_entry(
            "http://a.example/seafood",
            make_menu_html(("cod", 9), ("COD", 1), ("Eel", 8)),
        ),
        make_log_entry(
            "http://a.example/seafood", make_menu_html(("Cod", 1)), status=500
        ),
        make_log_entry(
            "http://a.example/seafood",
            make_menu_html(("Cod", 9), ("Eel", 7)),
            seconds=899.5,
        ),
        make_log_entry(
            "http://a.example/seafood",
            make_menu_html(("Cod", 9), *long_menu),
            seconds=900,
        ),
        make_log_entry(
            "HTTP://A.example:80/copy", make_menu_html(*long_menu), seconds=901
        ),
        make_log_entry("http://copy.example", make_menu_html(*reversed(long_menu))),
        make_log_entry(
            "http://fallback.example",
            '<a href="?p=1&amp;q=2">Our <b>Me</b>nu</a>' + make_menu_html(*soups),
        ),
        make_log_entry(
            "http://fallback.example?p=1&q=2", make_menu_html(("Unseen", 1)), status=429
        ),
        make_log_entry(
            "http://lost.example",
            '<a href="//gone.example/menu"></a><a href="mailto:x@y"></a>'
            + make_menu_html(("Pie", 3)),
        ),
        make_log_entry(
            "http://flat.example/x/y",
            "<div><b>Tea</b><u>$2</u><b>Pie  \n one</b><u>$3</u></div>"
            + edge_case_html,
        ),
        make_log_entry(
            "http://empty.example",
            '<a href="/menu">m</a><a href="">me</a><a href="#top">'
            + make_menu_html(("Pie", 3)),
        ),
        make_log_entry("http://empty.example/menu", '<a href="/one"></a>'),
        make_log_entry(
            "http://empty.example/one",
            '<a href="menu"></a><a href="two"></a>' + make_meta_refresh("two"),
        ),
        make_log_entry(
            "http://empty.example/two",
            '<a href="//lost.example"><a href="//copy.example">'
            + make_meta_refresh("/menu"),
        ),
        make_log_entry(
            "http://broken.example",
            '<a href="http://[menu">x</a>'
            + make_meta_refresh("http://nobody.example")
            + make_menu_html(("Pie", 3)),
        ),
        make_log_entry("http://circle.example/0", make_meta_refresh("1")),
        make_log_entry("http://circle.example/1", make_meta_refresh("2")),
        make_log_entry("http://circle.example/2", make_meta_refresh("1")),
        make_log_entry("http://circle.example/self", make_meta_refresh("")),
        make_log_entry("http://null.example"),
        make_log_entry("httpcafe.example", status=None, error="no scheme"),
        make_log_entry("http://held-out.example", status=503),
        make_log_entry(
            "http://held-out.example", make_menu_html(("12345", 7), ("Gift", 0))
        ),
    )

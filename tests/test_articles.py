from datetime import datetime

import pandas as pd

from covera.functions import html as H

# Written dates and what they mean; None where they are no date.
DATES = {
    "2024-05-19T02:15:00+02:00": datetime(2024, 5, 19, 2, 15),
    "2024-05-19T02:15:00-0330": datetime(2024, 5, 19, 2, 15),
    "2024-05-19t2:5:0Z": datetime(2024, 5, 19, 2, 5),
    "  28 JUIN 2024 ": datetime(2024, 6, 28),
    "13/7/2024": datetime(2024, 7, 13),
    "5 Apr 2023": datetime(2023, 4, 5),
    "05  april 2023": datetime(2023, 4, 5),
    "2023-1-5": datetime(2023, 1, 5),
    "10 FÉVRIER 2025": datetime(2025, 2, 10),
    "3 déc 2022": datetime(2022, 12, 3),
    "7 juil 2021": datetime(2021, 7, 7),
    "1 mars 2020": datetime(2020, 3, 1),
    "2024-02-29": datetime(2024, 2, 29),
    "2022-02-29": None,
    "31/02/2022": None,
    "hier": None,
    "1er mai 2026": None,
    "2021-09-30T23:15:00.250Z": None,
    "1 sept. 2021": None,
    "2024-01-01T10:00:60": None,
    "2024-01-01T24:00:00": None,
    "+2024-01-01": None,
    "2024-05-19T02:15:00+25:00": None,
    "": None,
    None: None,
}


def test_deeply_nested_page():
    # Made-up page for the test.
    page = "<h1>Titre</h1>" + "<div><b>" * 5000 + "<a href='/x'>lien</a>"
    assert H.extract_article(page)["titre"] == "Titre"
    assert H.hrefs(page) == ["/x"] and H.strip_html(page) == "Titre lien"


def test_strip_html_rules():
    # Made-up markup for the test.
    assert H.strip_html("<b>Santé</b>&nbsp;&amp; <i>prévention</i>  ") == "Santé & prévention"
    assert H.strip_html("a<script>var x = '</p>';</script>b") == "a b"
    assert H.strip_html(None) == ""


def test_extract_article_rules():
    # Made-up page for the test.
    page = ("<html><head><meta property='og:title' content=' OG '><meta property='og:image' content=' i.png '>"
            "</head><body><h1>  Un   <small>titre</small> </h1><div class='x article-content'>"
            "<p>court</p><p>Un paragraphe suffisamment long pour être gardé ici.<p>Imbriqué mais aussi assez long pour compter."
            "</div><time datetime=''> 3 mai 2024 </time></body></html>")
    a = H.extract_article(page)
    assert a["titre"] == "Un titre" and a["image_url"] == "i.png" and a["date_publication_str"] == "3 mai 2024"
    assert a["resume"].split("\n\n")[1] == "Imbriqué mais aussi assez long pour compter."
    assert H.extract_article("<h1>Erreur 404</h1>") is None

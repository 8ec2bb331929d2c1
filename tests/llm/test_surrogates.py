"""Surrogates of national layouts, titles and many names. All people and numbers here are made up."""

from emporium.llm.surrogates import surrogates, with_surrogates


def test_single_names_never_share_a_surrogate(spark):
    letters = "abcdefghij"
    names = [f"Mr S{a}{b}{c}{d}" for a in letters for b in letters for c in letters[:5] for d in letters]
    found = surrogates(spark.createDataFrame([(n,) for n in names], "value string"), "key").collect()
    assert len(found) == len({r.surrogate for r in found}) == len(names)
    assert all(r.surrogate.startswith("Mr ") and r.surrogate.count(" ") == 1 for r in found)


def test_national_numbers_titles_and_other_digits(spark):
    private = [
        "06 12 34 56 78", "030 12345678", "(030) 1234567", "0171/1234567", "020 7946 0958", "912 345 678", "912 34 56 78", "0033 6 12 34 56 78",
        "+٤٩ ٣٠ ١٢٣٤٥٦٧٨", "Dr. Ann Quist", "Herr Prof. Dr. Quist", "Sra. Quist", "M. Quist", "Mme Anne-Marie Quist", "My name is Ann Quist",
    ]
    public = ["on 01.02.2020 at 10", "01-02-2020 12", "version 1.10.2", "Size M Shirt", "0.12345678", "in 2020 and 2021", "1 000 000"]
    rows = [(i, f"so: {t}, yes") for i, t in enumerate(private + public)]
    found = {r.doc_id: r for r in with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert [t for i, t in enumerate(private) if found[i].n_replaced != 1 or t in found[i].text or "Quist" in found[i].text] == []
    assert [t for i, t in enumerate(public, len(private)) if found[i].n_replaced or t not in found[i].text] == []
    assert found[10].text.startswith("so: Herr Prof. Dr. ")


def test_gender_tells_people_apart_and_repeated_names_are_replaced(spark):
    rows = [
        (1, "Mr Quist and Mrs Quist met. Later Quist left, not Quister."), (2, "Dr Berg saw Mr Berg. Berg's dog."),
        (3, "Mr John Quist came. John Quist and Quist left; Mr Quist stayed."), (4, "Quist alone"),
    ]
    found = {r.doc_id: r.text for r in with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    words = found[1].split()
    assert words[1] != words[4] and words[7] in (words[1], words[4]) and found[1].endswith("not Quister.")
    first, second = found[2].split(". ")
    assert first.split()[1] == first.split()[4] == second.split("'")[0]
    assert "Quist" not in found[3] and found[3].count(found[3][3:].split(" came")[0]) == 2 and found[4] == "Quist alone"

import pyarrow as pa
import pytest

from tests.llm.support import (
    CLASHING_NAMES,
    make_documents_table,
    generate_text,
    write_corpus,
)

FOOTER = "This footer is long enough to count, and many pages have it."
LEAKED_ITEM = generate_text("item", 30)


def edge_case_rows():
    """Return rows covering nulls in every column, blank and long texts, duplicate ids and rows."""
    pages = [
        (n, f"{generate_text(n, 60, lang)}\n{FOOTER}", lang, f"site{n % 3}", 0)
        for n, lang in enumerate(["north", "north", "south"] * 8)
    ]
    return [
        *pages,
        pages[0],
        pages[0],
        (1, generate_text("same id", 40), "north", "site1", None),
        (
            None,
            f"{generate_text('no id', 40)} MIT license\n{FOOTER.upper()}\t",
            None,
            None,
            None,
        ),
        (None, generate_text("no id either", 40), "north", None, 3),
        (None, None, None, None, None),
        (30, None, "north", "site0", 0),
        (31, "", None, "", 0),
        (32, " \t\r\n\x0b\x0c", "south", "site0", 6),
        (
            33,
            f"{generate_text('long', 30_000)} CC-BY {LEAKED_ITEM}",
            "north",
            "site0",
            None,
        ),
        (34, "x" * 20_000, "north", "site2", None),
        (
            35,
            "İ MİT License, ÀPACHE license; apache license 🙂 \x00 cc_by",
            "south",
            "site2",
            1,
        ),
        # Synthetic toxic text, written for these tests.
        (
            36,
            f"{generate_text('rude', 20)} You are a stupid idiot, and I will hurt you.",
            "north",
            "site1",
        ),
        (-(2**63), "one", "north", "site1", 3),
        (2**63 - 1, f"two words\n\n  {FOOTER}\n{FOOTER}", "north", "site1", 9),
    ]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    docs = make_documents_table(edge_case_rows())
    for name in [*CLASHING_NAMES, "odd.name`"]:
        docs = docs.append_column(name, pa.array(["extra"] * len(docs)))
    tags = pa.array(
        [[("kind", "extra")]] * len(docs), pa.map_(pa.string(), pa.string())
    )
    labels = [(n, 1, 0) for n in range(24)]
    labels += [
        (0, 1, 0),
        (2, 0, 1),
        (None, 1, 1),
        (30, None, None),
        (31, 0, 0),
        (999, 0, 1),
    ]
    benchmark = [
        (1, LEAKED_ITEM),
        (1, LEAKED_ITEM),
        (2, None),
        (3, ""),
        (None, generate_text("x", 20)),
    ]
    folder = tmp_path_factory.mktemp("odd_corpus")
    return write_corpus(folder, docs.append_column("tags", tags), labels, benchmark)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("empty_corpus"), make_documents_table([])
    )


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd_corpus", "empty_corpus"])
def awkward_corpus(request):
    return request.getfixturevalue(request.param)

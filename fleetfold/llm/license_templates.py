"""Text templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text to match and the label to assign to its matches.

    A ``verbatim`` template requires an exact, contiguous word match. Other templates tolerate word
    substitutions, insertions and deletions, such as filled-in names and years.
    """

    name: str
    label: str
    text: str
    verbatim: bool = False


def make_phrase_template(text: str, label: str) -> Template:
    """Create a verbatim template that uses its text as its name."""
    return Template(text, label, text, verbatim=True)


# Names of the four main license families.
BASE_PHRASES = (
    make_phrase_template("gnu general public license", "gpl"),
    make_phrase_template("apache license", "apache"),
    make_phrase_template("cc by", "cc-by"),
    make_phrase_template("mit license", "mit"),
)

# Names of additional licenses and of restricted variants within a family.
MORE_PHRASES = (
    make_phrase_template("gnu lesser general public license", "lgpl"),
    make_phrase_template("gnu affero general public license", "agpl"),
    make_phrase_template("mozilla public license", "mpl"),
    make_phrase_template("bsd license", "bsd"),
    make_phrase_template("creative commons attribution", "cc-by"),
    make_phrase_template("cc by nc", "cc-by-nc"),
    make_phrase_template("cc by nd", "cc-by-nd"),
    make_phrase_template("cc by sa", "cc-by-sa"),
    make_phrase_template("all rights reserved", "rights-reserved"),
)

# Grant clauses from the standard license texts and file headers.
NOTICES = (
    Template(
        "mit-grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    Template(
        "bsd-grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    Template(
        "isc-grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "apache-header",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "gpl-header",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    Template(
        "mpl-header",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense-dedication",
        "public-domain",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
)

STANDARD_TEMPLATES = (*BASE_PHRASES, *MORE_PHRASES, *NOTICES)

"""Built-in templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text that identifies a license. Matching ignores case and punctuation.

    A ``name`` is a generic mention and a ``variant`` is a more specific one; both require an exact word match. A
    ``notice`` is the license's own wording and is fuzzy-matched to allow for edits.
    """

    kind: str
    label: str
    text: str


NAME = "name"
VARIANT = "variant"
NOTICE = "notice"

# Common license family names, mapped to their labels.
_NAMES = {
    "GNU General Public License": "gpl",
    "Apache License": "apache",
    "CC BY": "cc-by",
    "MIT License": "mit",
}

# Phrases that identify a specific license or state that none is granted.
_VARIANTS = {
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Apache License, Version 2.0": "apache-2.0",
    "Mozilla Public License": "mpl",
    "Creative Commons Attribution": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "CC0 1.0": "cc0",
    "All rights reserved": "all-rights-reserved",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation"
)

# The opening sentences of each license's standard notice.
_NOTICES = {
    "gpl": _GNU_NOTICE.format("General"),
    "lgpl": _GNU_NOTICE.format("Lesser General"),
    "agpl": _GNU_NOTICE.format("Affero General"),
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software"
    ),
}

TEMPLATES = (
    *(Template(NAME, label, text) for text, label in _NAMES.items()),
    *(Template(VARIANT, label, text) for text, label in _VARIANTS.items()),
    *(Template(NOTICE, label, text) for label, text in _NOTICES.items()),
)

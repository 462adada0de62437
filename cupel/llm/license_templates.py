"""Text templates used to detect licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the license ``label``.

    A passage matches if its similarity (one minus the word-level edit distance, normalized by the
    longer of the two texts) is at least ``min_similarity``. A value of 1 requires an exact word match.
    """

    name: str
    label: str
    text: str
    min_similarity: float = 0.8


# Short references to a license by name, which require an exact word match.
KEY_PHRASES = (
    Template("mit phrase", "mit", "under the MIT license", 1.0),
    Template("apache phrase", "apache-2", "Apache License, Version 2", 1.0),
    Template("cc-by-nc phrase", "cc-by-nc", "CC BY-NC", 1.0),
)

# Additional short references, and sentences from the standard notices of widely used licenses.
NOTICES = (
    Template("cc-by-sa phrase", "cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-nd phrase", "cc-by-nd", "CC BY-ND", 1.0),
    Template("reserved phrase", "all-rights-reserved", "All rights reserved", 1.0),
    Template("gpl-2 phrase", "gpl-2", "GNU General Public License, version 2", 1.0),
    Template("gpl-3 phrase", "gpl-3", "GNU General Public License, version 3", 1.0),
    Template(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache notice",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl notice",
        "gpl-family",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "mpl notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file",
    ),
    Template(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES

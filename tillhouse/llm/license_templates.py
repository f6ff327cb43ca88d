"""Templates for the license scan: license names and standard license notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

CORE_NAME = "core name"
NAME = "name"
NOTICE = "notice"
MIN_NOTICE_SIMILARITY = 0.7

# The four most common license names, mapped to their labels.
CORE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional license names and rights statements, mapped to their labels.
NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "all rights reserved": "all-rights-reserved",
}

# The opening text of each license's standard notice, keyed by label.
NOTICES = {
    "agpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU Affero General Public License as published by the Free Software
        Foundation, either version 3 of the License, or (at your option) any later version.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the
        terms of the GNU Lesser General Public License as published by the Free Software
        Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose""",
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``kind``, ``label``, ``text`` and ``min_similarity``.

    License names require an exact match.
    """
    rows = [
        *((CORE_NAME, label, text, 1.0) for text, label in CORE_NAMES.items()),
        *((NAME, label, text, 1.0) for text, label in NAMES.items()),
        *(
            (NOTICE, label, text, MIN_NOTICE_SIMILARITY)
            for label, text in NOTICES.items()
        ),
    ]
    template_array = array(*(struct(*map(lit, row)) for row in rows))
    templates = spark.range(1, numPartitions=1).select(inline(template_array))
    return templates.toDF("kind", "label", "text", "min_similarity")

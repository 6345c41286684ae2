"""Check XML documents for well-formedness and extract their text.

Spark's ``xpath`` fails the whole job on a single malformed value and drops text adjacent to
CDATA, while ``from_xml`` accepts trailing text and multiple root elements. Parsing therefore uses
the standard library's expat, and all downstream processing uses Spark expressions.
"""

from __future__ import annotations

import re
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, regexp_replace, replace

from cataloom.functions.arrow import make_arrow_udf

# Escape sequences for characters that remain escaped in published text. The ampersand must come
# first to avoid double-escaping the other sequences.
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#x0d;"}

_BOM_AND_DECLARATION_PATTERN = r"\A\x{FEFF}?(?:<\?xml[ \t\r\n][^>]*\?>)?"
_NODES_TYPE = pa.list_(pa.struct([("depth", pa.int8()), ("text", pa.string())]))


def is_well_formed(data: Column | str) -> Column:
    """Check whether the bytes are a single well-formed UTF-8 XML 1.0 document with no DOCTYPE."""
    return make_arrow_udf(_well_formed, pa.bool_())(data)


def parse_xml_nodes(content: Column | str, path: str, movable: bool = False) -> Column:
    """Parse elements and text nodes into an array of ``struct<depth, text>``, in document order.

    ``depth`` is the node's level along ``path``: for ``/body/ul/li`` it is 1 at ``/body``, 3 at
    ``/body/ul/li`` and -1 outside that path. Elements have null text, and text nodes inherit
    their parent's depth. Tags, comments and processing instructions end a text node; CDATA does
    not. Returns null for content that fails :func:`is_well_formed`. For ``movable``, see
    :func:`~cataloom.functions.arrow.make_arrow_udf`.
    """
    steps = {(depth, name): depth + 1 for depth, name in enumerate(path.split("/")[1:])}
    parse_udf = make_arrow_udf(_xml_nodes, _NODES_TYPE, steps, movable=movable)
    return parse_udf(call_function("binary", content))


def xml_escape(text: Column | str) -> Column:
    """Escape the characters in ``XML_ESCAPES`` so the text can be safely embedded in markup."""
    for character, escape in XML_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def strip_xml_declaration(text: Column) -> Column:
    """Strip any leading byte-order mark and XML declaration, leaving the rest unchanged."""
    return regexp_replace(text, _BOM_AND_DECLARATION_PATTERN, "")


def _reject_doctype(*_details) -> None:
    raise expat.ExpatError("a DOCTYPE could expand entities or fetch external ones")


def _check_version(version: str, *_details) -> None:
    if not re.fullmatch(r"1\.[0-9]+", version):
        raise expat.ExpatError("unknown XML version")


def _try_parse(parser: expat.XMLParserType, data: bytes) -> bool:
    # NUL is invalid in XML, but a NUL byte would make expat auto-detect the input as UTF-16.
    if b"\0" in data:
        return False
    parser.StartDoctypeDeclHandler = _reject_doctype
    parser.XmlDeclHandler = _check_version
    try:
        parser.Parse(data, True)
    except expat.ExpatError:
        return False
    return True


def _well_formed(data: bytes) -> bool:
    return _try_parse(expat.ParserCreate("utf-8"), data)


def _xml_nodes(data: bytes, steps: dict[tuple[int, str], int]) -> list[tuple] | None:
    nodes = []
    depth_stack = [0]

    def start_element(name, _attributes):
        depth = steps.get((depth_stack[-1], name), -1)
        depth_stack.append(depth)
        nodes.append((depth, None))

    parser = expat.ParserCreate("utf-8")
    # Size the buffer for the whole document so text is flushed only before another handler runs.
    parser.buffer_size = len(data) + 1
    parser.buffer_text = True
    parser.StartElementHandler = start_element
    parser.EndElementHandler = lambda _name: depth_stack.pop()
    parser.CharacterDataHandler = lambda text: nodes.append((depth_stack[-1], text))
    parser.CommentHandler = parser.ProcessingInstructionHandler = lambda *_details: None
    return nodes if _try_parse(parser, data) else None

"""Arrow UDFs for XML parsing that Spark's built-in functions do not support.

`from_xml` requires every element's path and name in its schema, and `xpath` fails the task on a malformed
document. Tills nest elements at any depth, add attributes without notice and send malformed files, so these
UDFs use the standard library parser. They return attributes as strings only; splitting, flattening and casting
are left to Spark. All UDFs are nested functions, so they are serialized to executors by value.

Namespaces are ignored: elements are matched by local name, whether or not their prefix is declared, and namespace
declarations are not treated as attributes. A purchase therefore parses the same standalone as within its file.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillfold.functions import ColumnOrName, as_column

# Parsed XML uses many times the memory of its source text, so limit the number of documents parsed at a time.
_XML_BATCH_SIZE = 32
# Field name for a child's undeclared attributes. It is not a valid XML attribute name, so it cannot collide.
EXTRA_ATTRIBUTES_KEY = "other attributes"
# Captures the encoding from the XML declaration at the start of a file.
DECLARED_ENCODING_PATTERN = r"""^<\?xml[^>]*?encoding\s*=\s*["']([\w.-]+)"""
# Returned by `extract_xml_outline` for a fragment that is exactly one element.
ELEMENT_PLACEHOLDER = "<_/>"


def decode_xml(
    content: ColumnOrName, file_header: ColumnOrName | None = None
) -> Column:
    """Decode a file's bytes using its byte order mark or XML declaration, defaulting to UTF-8.

    To decode part of a file, pass the file's leading bytes as `file_header`. Content that cannot be decoded is
    passed through unchanged for downstream readers to handle.
    """

    def to_utf8(data: bytes, header: bytes) -> bytes:
        encoding_match = re.match(DECLARED_ENCODING_PATTERN.encode(), header)
        encoding = (
            "utf-16"
            if header[:2] in (b"\xff\xfe", b"\xfe\xff")
            else encoding_match and encoding_match[1].decode()
        )
        try:
            return data.decode(encoding or "utf-8").encode()
        except (LookupError, UnicodeError):
            return data

    @F.arrow_udf("binary")
    def transcode(contents: pa.Array, headers: pa.Array) -> pa.Array:
        return pa.array(
            map(to_utf8, contents.to_pylist(), headers.to_pylist()), pa.binary()
        )

    return transcode(content, content if file_header is None else file_header).cast(
        "string"
    )


def extract_xml_outline(xml: ColumnOrName) -> Column:
    """Reduce an XML fragment to the outline needed to check that the full document is well-formed.

    The outline consists of the unmatched end tags, a marker for top-level content, and the unmatched start tags. The
    marker is empty for whitespace and comments, `ELEMENT_PLACEHOLDER` for a single element, and `...` for anything
    else, which is only valid inside an element. If tags are improperly nested, only the mismatched pair is returned.
    Outlines compose: concatenated outlines have the same outline as the concatenated fragments.
    """
    token_pattern = re.compile(
        rb"<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>|(<!\[CDATA\[.*?\]\]>|[^<\s][^<]*)"
        rb"""|<(/?)([^\s<>/]+)(?=[\s/>])[^<>"']*(?:(?:"[^<"]*"|'[^<']*')[^<>"']*)*>""",
        re.DOTALL,
    )

    def build_outline(text: bytes) -> bytes:
        end_tags, top_level, open_tags = [], b"", []
        for match in token_pattern.finditer(text):
            content, is_end, name = match.groups()
            if is_end and not open_tags:
                end_tags.append(name)
                top_level = b""
            elif is_end and (innermost := open_tags.pop()) != name:
                return b"<%s></%s>" % (innermost, name)
            elif name and not is_end and not match[0].endswith(b"/>"):
                open_tags.append(name)
            elif (name or content) and not open_tags:
                top_level = (
                    b"..." if content or top_level else ELEMENT_PLACEHOLDER.encode()
                )
        return b"".join(
            [
                *[b"</%s>" % name for name in end_tags],
                top_level,
                *[b"<%s>" % name for name in open_tags],
            ]
        )

    @F.arrow_udf("string")
    def build_outlines(texts: pa.Array) -> pa.Array:
        return pa.array(
            [build_outline(text.as_py()).decode(errors="replace") for text in texts],
            pa.string(),
        )

    return build_outlines.asNondeterministic()(as_column(xml).cast("binary"))


def _make_tree_parser() -> Callable[[bytes | None], Element]:
    """Return a function that parses a UTF-8 document into its root element, raising `ExpatError` if it is malformed."""
    prefixed_tag_pattern = re.compile(rb"<[^\s<>/!?:]+:")

    def parse_tree(text: bytes | None) -> Element:
        builder = TreeBuilder()
        parser = ParserCreate("utf-8")
        parser.StartElementHandler, parser.EndElementHandler = (
            builder.start,
            builder.end,
        )
        parser.Parse(text or b"", True)
        root = builder.close()
        if b"xmlns" in text or prefixed_tag_pattern.search(text):
            for element in root.iter():
                element.tag = element.tag.rpartition(":")[2]
                element.attrib = {
                    name: value
                    for name, value in element.items()
                    if name.partition(":")[0] != "xmlns"
                }
        return root

    return parse_tree


def parse_xml_records(
    xml: ColumnOrName,
    tag: str,
    attributes: Sequence[str] = (),
    child_path: str = "*",
    child_attributes: Sequence[str] = (),
    exclude_from_extras: Collection[str] | None = None,
) -> Column:
    """Parse a document into `struct<error, records: array<struct<own, children>>>`.

    Each `tag` element, at any depth, produces one record. `own` holds its declared `attributes`, and `children`
    holds the declared `child_attributes` of each element under it that matches `child_path`. Missing attributes
    are null. If `exclude_from_extras` is not None, each child also has an `EXTRA_ATTRIBUTES_KEY` field listing the
    attributes that are neither declared nor excluded, as sorted `name=value` strings. For a malformed document,
    `error` holds the parser's message and `records` is null.
    """
    own_fields, child_fields = (
        dict.fromkeys(names, pa.string()) for names in (attributes, child_attributes)
    )
    extra_fields = (
        {}
        if exclude_from_extras is None
        else {EXTRA_ATTRIBUTES_KEY: pa.list_(pa.string())}
    )
    record_type = pa.struct(
        {
            "own": pa.struct(own_fields),
            "children": pa.list_(pa.struct(child_fields | extra_fields)),
        }
    )
    document_type = pa.struct({"error": pa.string(), "records": pa.list_(record_type)})
    parse_tree = _make_tree_parser()
    known_names = {*child_attributes, *(exclude_from_extras or ())}

    def with_extras(child: Element) -> dict:
        return {
            **child.attrib,
            EXTRA_ATTRIBUTES_KEY: sorted(
                f"{name}={value}"
                for name, value in child.items()
                if name not in known_names
            ),
        }

    def parse_children(element: Element) -> list[dict]:
        return [
            with_extras(child) if extra_fields else child.attrib
            for child in element.iterfind(child_path)
        ]

    def parse_document(text: bytes | None) -> dict:
        try:
            return {
                "records": [
                    {"own": element.attrib, "children": parse_children(element)}
                    for element in parse_tree(text).iter(tag)
                ]
            }
        except ExpatError as error:
            return {"error": str(error)}

    @F.arrow_udf(from_arrow_type(document_type))
    def read_xml(texts: pa.Array) -> pa.Array:
        chunks = (
            texts.slice(start, _XML_BATCH_SIZE).to_pylist()
            for start in range(0, len(texts), _XML_BATCH_SIZE)
        )
        return pa.chunked_array(
            [pa.array(map(parse_document, chunk), document_type) for chunk in chunks],
            document_type,
        ).combine_chunks()

    # Mark as nondeterministic so the optimizer does not copy the UDF into a filter and parse every document twice.
    return read_xml.asNondeterministic()(as_column(xml).cast("binary"))


def count_xml_attributes(xml: ColumnOrName, tag: str) -> Column:
    """Count a document's attributes as `array<struct<element, attribute, is_empty, occurrences>>`.

    Counts cover every `tag` element and its descendants. A malformed document produces an empty array.
    """
    entry_type = pa.struct(
        {
            "element": pa.string(),
            "attribute": pa.string(),
            "is_empty": pa.bool_(),
            "occurrences": pa.int64(),
        }
    )
    parse_tree = _make_tree_parser()

    def count_in_document(text: bytes | None) -> list[tuple]:
        try:
            root = parse_tree(text)
        except ExpatError:
            return []
        elements = {element for record in root.iter(tag) for element in record.iter()}
        counts = Counter(
            (element.tag, name, not value)
            for element in elements
            for name, value in element.items()
        )
        return [(*key, occurrences) for key, occurrences in counts.items()]

    @F.arrow_udf(from_arrow_type(pa.list_(entry_type)))
    def count_attributes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [count_in_document(text) for text in texts.to_pylist()],
            pa.list_(entry_type),
        )

    return count_attributes(as_column(xml).cast("binary"))

"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Callable, Hashable, Iterable, Mapping


def find_connected_components(
    links_by_node: Mapping[Hashable, Iterable[Hashable]],
) -> list[set]:
    """Return the sets of nodes that are transitively connected by shared links."""
    components: list[tuple[set, set]] = []
    for node, node_links in links_by_node.items():
        nodes, links = {node}, set(node_links)
        overlapping = [component for component in components if component[1] & links]
        for component in overlapping:
            components.remove(component)
            nodes, links = nodes | component[0], links | component[1]
        components.append((nodes, links))
    return [nodes for nodes, _ in components]


def cheapest_first(candidates: Iterable[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Greedily match ``(cost, left, right)`` candidates one-to-one, lowest cost first."""
    matches: dict[int, int] = {}
    for _, left, right in sorted(candidates):
        if left not in matches and right not in matches.values():
            matches[left] = right
    return list(matches.items())


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def extract_textarea_titles(html: str) -> list[str]:
    """Return the title of each ``<textarea>`` by scanning the HTML character by character."""
    whitespace, html_lower, titles, pos = " \t\n\f\r", html.lower(), [], 0

    def consume_while(predicate: Callable[[str], bool]) -> str:
        nonlocal pos
        start = pos
        while pos < len(html) and predicate(html[pos]):
            pos += 1
        return html[start:pos]

    def parse_attribute_value() -> str:
        nonlocal pos
        consume_while(lambda char: char in whitespace)
        if (quote := html[pos : pos + 1]) not in ("'", '"'):
            return consume_while(lambda char: char not in whitespace + ">")
        pos += 1
        value = consume_while(lambda char: char != quote)
        pos += 1
        return value

    while (pos := html.find("<", pos) + 1) > 0:
        if html.startswith("!--", pos):
            pos = (html + " -->").index("-->", pos + 3)
            continue
        is_end_tag = html.startswith("/", pos)
        pos += is_end_tag
        if not html[pos : pos + 1].isalpha():
            continue
        tag, attributes = (
            consume_while(lambda char: char not in whitespace + "/>").lower(),
            {},
        )
        while pos < len(html) and html[pos] != ">":
            pos += 1
            if html[pos - 1] in whitespace + "/":
                continue
            name = html[pos - 1] + consume_while(
                lambda char: char not in whitespace + "/>="
            )
            consume_while(lambda char: char in whitespace)
            has_value = html.startswith("=", pos)
            pos += has_value
            attributes.setdefault(
                name.lower(), parse_attribute_value() if has_value else ""
            )
        if pos < len(html) and not is_end_tag and tag in ("script", "textarea"):
            titles += [attributes.get("title", "")] if tag == "textarea" else []
            end_tag_offsets = [
                html_lower.find(f"</{tag}{char}", pos) for char in whitespace + "/>"
            ]
            pos = min(
                (offset for offset in end_tag_offsets if offset >= 0), default=len(html)
            )
    return titles

"""Flatten one Python source text into rows of syntax facts.

This is the only per-row Python in the engine.  It runs inside an
Arrow-batched ``mapInArrow`` task and does no analysis of its own: it parses
the text with the standard library's ``ast`` module (the code is never
executed) and reports facts about a few node kinds.  Every decision made from
the facts (is it a test, a stub, an import edge) is a Spark filter or join.

Rows, one per reported node, in breadth-first order over the tree with
siblings in source order (the order of ``ast.walk``):

============ ============================================================
kind         name / qualifier / level
============ ============================================================
Module       one per parsed file; ``parse_status`` 'ok'
ClassDef     class name
FunctionDef  function name (synchronous ``def``)
AsyncFunctionDef function name
Import       one row per alias, the dotted name as written
ImportFrom   the module as written (null for ``from . import x``), level
Raise        callee's last identifier when the exception is a call
Call         callee name when the callee is a bare name
Attribute    attribute name; qualifier = base name when the base is a name
Name         identifier; only inside a function or in a class's bases
============ ============================================================

``parent_id`` and ``field`` locate the node in its parent (``body``,
``bases``, ...); ``def_ids`` lists the enclosing synchronous functions,
outermost first.  Repeated Call, Attribute and Name mentions with the same
text in the same innermost function (or at module level) are reported once,
at their first position, which keeps the table proportional to the distinct
facts rather than to every token.  A file that does not parse yields a
single Module row with ``parse_status`` 'syntax_error' or 'too_complex'.

:func:`raise_facts`, :func:`mention_facts`, :func:`outline_facts` and
:func:`definition_facts` report fewer of these rows, for questions about stubs,
dependencies or test catalogs alone.
"""

from __future__ import annotations

import ast
from collections import deque

# Parser refusals caused by nesting depth rather than by the grammar.
_DEPTH_MESSAGES = ("too many nested parentheses", "too many levels of indentation",
                   "too many statically nested blocks")
# Leaf node types that carry no facts; skipped to keep the walk short.
_LEAVES = (ast.expr_context, ast.operator, ast.boolop, ast.unaryop, ast.cmpop)

COLUMNS = ("node_id", "parent_id", "field", "kind", "name", "qualifier", "level",
           "lineno", "def_ids", "parse_status")


def parse_status_of(text: str) -> tuple[str, ast.AST | None]:
    """Parse ``text``; return ('ok', tree) or the reason it was refused."""
    try:
        return "ok", ast.parse(text)
    except (RecursionError, MemoryError):
        return "too_complex", None
    except SyntaxError as exc:
        msg = str(getattr(exc, "msg", "") or "")
        if msg.startswith(_DEPTH_MESSAGES):
            return "too_complex", None
        return "syntax_error", None
    except Exception:
        return "syntax_error", None


def status_facts(text: str) -> list[tuple]:
    """Only the Module row: whether the text parses."""
    status, _ = parse_status_of(text)
    return [(0, None, None, "Module", None, None, None, None, [], status)]


def facts(text: str) -> list[tuple]:
    """Syntax fact rows of one source text (see the module docstring)."""
    status, tree = parse_status_of(text)
    if tree is None:
        return [(0, None, None, "Module", None, None, None, None, [], status)]
    try:
        return _walk(tree)
    except (RecursionError, MemoryError):
        return [(0, None, None, "Module", None, None, None, None, [], "too_complex")]


def raise_facts(text: str) -> list[tuple]:
    """The Module row, every synchronous function that directly raises the result
    of a call, and these raises.  Only ``node_id``, ``parent_id`` and the names are
    given; the ids hold within this result."""
    status, tree = parse_status_of(text)
    return [(0, None, None, "Module", None, None, None, None, [], status), *(_raises(tree) if tree else ())]


def mention_facts(text: str) -> list[tuple]:
    """The Module row and all imports, called names and qualifiers of the file, each
    distinct one once."""
    status, tree = parse_status_of(text)
    return [(0, None, None, "Module", None, None, None, None, [], status), *(_mentions(tree) if tree else ())]


def outline_facts(text: str) -> list[tuple]:
    """What :func:`raise_facts` reports and, if a function is among it, what
    :func:`mention_facts` does."""
    status, tree = parse_status_of(text)
    module = (0, None, None, "Module", None, None, None, None, [], status)
    raises = _raises(tree) if tree else []
    return [module, *raises, *(_mentions(tree) if raises else ())]


def definition_facts(text: str) -> list[tuple]:
    """The Module row, all classes with their direct bases, and all synchronous
    functions, in the order of :func:`facts`.  The ids hold within this result, and
    enclosing functions are not given."""
    status, tree = parse_status_of(text)
    return [(0, None, None, "Module", None, None, None, None, [], status), *(_definitions(tree) if tree else ())]


def _definitions(tree: ast.Module) -> list[tuple]:
    # Definitions are statements, so expressions are not searched.
    rows: list[tuple] = []
    queue: deque = deque([(tree, 0)])
    next_id = 1
    while queue:
        node, nid = queue.popleft()
        for fname in _HOLDERS[node.__class__]:
            for child in getattr(node, fname):
                cls = child.__class__
                if cls in _HOLDERS:
                    queue.append((child, next_id))
                    if cls is ast.FunctionDef or cls is ast.ClassDef:
                        rows.append((next_id, nid, fname, _NAMES[cls], child.name, None, None, child.lineno, [], None))
                    if cls is ast.ClassDef:
                        rows.extend(_base(base, next_id) for base in child.bases
                                    if base.__class__ in (ast.Name, ast.Attribute))
                    next_id += 1
    return rows


def _base(node: ast.Name | ast.Attribute, class_id: int) -> tuple:
    if node.__class__ is ast.Name:
        return (None, class_id, "bases", "Name", node.id, None, None, node.lineno, [], None)
    qualifier = node.value.id if node.value.__class__ is ast.Name else None
    return (None, class_id, "bases", "Attribute", node.attr, qualifier, None, node.lineno, [], None)


def _raises(tree: ast.Module) -> list[tuple]:
    rows: list[tuple] = []
    blocks = [tree]
    next_id = 1
    while blocks:
        node = blocks.pop()
        callees = []
        for fname in _HOLDERS[node.__class__]:
            for child in getattr(node, fname, ()):
                if child.__class__ is ast.Raise:
                    if fname == "body" and node.__class__ is ast.FunctionDef:
                        callees.append(_raised_callee(child))
                elif child.__class__ in _HOLDERS:
                    blocks.append(child)
        callees = [c for c in dict.fromkeys(callees) if c is not None]
        if callees:
            rows.append((next_id, None, None, "FunctionDef", node.name, None, None, None, [], None))
            rows.extend((next_id + i, next_id, "body", "Raise", callee, None, None, None, [], None)
                        for i, callee in enumerate(callees, 1))
            next_id += len(callees) + 1
    return rows


def _mentions(tree: ast.Module) -> list[tuple]:
    found: dict[tuple, None] = {}
    todo: list[ast.AST] = [tree]
    pop, push = todo.pop, todo.append
    while todo:
        node = pop()
        cls = node.__class__
        if cls is ast.Call:
            if node.func.__class__ is ast.Name:
                found["Call", node.func.id, None, None] = None
        elif cls is ast.Attribute:
            if node.value.__class__ is ast.Name:
                found["Attribute", None, node.value.id, None] = None
                continue
        elif cls is ast.Import:
            for alias in node.names:
                found["Import", alias.name, None, 0] = None
            continue
        elif cls is ast.ImportFrom:
            found["ImportFrom", node.module, None, node.level] = None
            continue
        for fname in _PARTS[cls]:
            value = getattr(node, fname, None)
            if value.__class__ is list:
                for item in value:
                    if item.__class__ not in _PLAIN:
                        push(item)
            elif value.__class__ not in _PLAIN:
                push(value)
    return [(None, None, None, kind, name, qualifier, level, None, [], None)
            for kind, name, qualifier, level in found]


def _raised_callee(node: ast.Raise) -> str | None:
    """Last identifier of the callee when the exception is a call."""
    if node.exc.__class__ is ast.Call:
        func = node.exc.func
        if func.__class__ is ast.Name:
            return func.id
        if func.__class__ is ast.Attribute:
            return func.attr
    return None


def _leaf_classes() -> frozenset:
    out = set()
    stack = list(_LEAVES)
    while stack:
        cls = stack.pop()
        out.add(cls)
        stack.extend(cls.__subclasses__())
    return frozenset(out)


_LEAF_CLASSES = _leaf_classes()
_AST = ast.AST
# Fields that hold statements, and the nodes that have such fields.
_BLOCKS = ("body", "orelse", "finalbody", "handlers", "cases")
_HOLDERS = {cls: tuple(f for f in cls._fields if f in _BLOCKS) for cls in vars(ast).values()
            if isinstance(cls, type) and issubclass(cls, (ast.mod, ast.stmt, ast.excepthandler, ast.match_case))
            and {"body", "cases"} & set(cls._fields)}
# Fields of each node that can hold others; these never do.
_TEXTS = {"ctx", "op", "ops", "id", "attr", "arg", "kind", "conversion", "is_async", "simple", "type_comment",
          "type_ignores", "rest", "kwd_attrs"}
_PARTS = {cls: tuple(f for f in cls._fields if f not in _TEXTS) for cls in vars(ast).values()
          if isinstance(cls, type) and issubclass(cls, ast.AST) and not issubclass(cls, ast.Constant)}
# Values of fields that mention no other node.
_PLAIN = _LEAF_CLASSES | {ast.Name, ast.Constant, str, int, bool, type(None)}
_DEFS = (ast.ClassDef, ast.FunctionDef, ast.AsyncFunctionDef)
_NAMES = {ast.ClassDef: "ClassDef", ast.FunctionDef: "FunctionDef",
          ast.AsyncFunctionDef: "AsyncFunctionDef"}


def _walk(tree: ast.AST) -> list[tuple]:
    rows: list[tuple] = []
    seen: set[tuple] = set()
    queue: deque = deque([(tree, None, None, ())])
    popleft, push = queue.popleft, queue.append
    leaves = _LEAF_CLASSES
    next_id = 0
    while queue:
        node, parent, field, defs = popleft()
        nid = next_id
        next_id += 1
        cls = node.__class__
        lineno = getattr(node, "lineno", None)
        if cls is ast.Name or cls is ast.Attribute or cls is ast.Call:
            name = qualifier = None
            if cls is ast.Call:
                func = node.func
                if func.__class__ is ast.Name:
                    name = func.id
                kind = "Call"
            elif cls is ast.Attribute:
                name = node.attr
                if node.value.__class__ is ast.Name:
                    qualifier = node.value.id
                kind = "Attribute"
            else:
                if defs or field == "bases":
                    name = node.id
                kind = "Name"
            if name is not None:
                key = (kind, name, qualifier, parent if field == "bases" else None,
                       defs[-1] if defs else None)
                if key not in seen:
                    seen.add(key)
                    rows.append((nid, parent, field, kind, name, qualifier, None, lineno,
                                 list(defs), None))
        elif cls in _NAMES:
            rows.append((nid, parent, field, _NAMES[cls], node.name, None, None, lineno,
                         list(defs), None))
        elif cls is ast.Module:
            rows.append((nid, None, None, "Module", None, None, None, None, [], "ok"))
        elif cls is ast.Import:
            for alias in node.names:
                rows.append((nid, parent, field, "Import", alias.name, None, 0, lineno,
                             list(defs), None))
        elif cls is ast.ImportFrom:
            rows.append((nid, parent, field, "ImportFrom", node.module, None, node.level, lineno,
                         list(defs), None))
        elif cls is ast.Raise:
            rows.append((nid, parent, field, "Raise", _raised_callee(node), None, None, lineno, list(defs), None))
        child_defs = defs + (nid,) if cls is ast.FunctionDef else defs
        for fname in cls._fields:
            value = getattr(node, fname, None)
            if value.__class__ is list:
                for item in value:
                    if isinstance(item, _AST) and item.__class__ not in leaves:
                        push((item, nid, fname, child_defs))
            elif isinstance(value, _AST) and value.__class__ not in leaves:
                push((value, nid, fname, child_defs))
    return rows

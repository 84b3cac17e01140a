"""Where the names of one Python source text come from and what is called.

Like :mod:`stubwise.functions.syntax_facts`, this only reports what is written;
Spark joins decide what a name means.  Facts are ``(kind, scope, source, name,
level)`` tuples, each distinct one once:

===== ============ ==================== ================== =====
kind  scope        source               name               level
===== ============ ==================== ================== =====
from  local name   module as written    imported name      dots
def                                     ``f`` or ``C.m``
call  ``f``, ``C.m`` name before the dot  called name
bind                                    name bound outside functions and classes
===== ============ ==================== ================== =====

A definition counts if it stands directly in the body of the file, or of a class
that does.  It makes all calls inside its body, nested definitions included.
"""

from __future__ import annotations

import ast
from collections.abc import Iterator

from stubwise.functions.syntax_facts import parse_status_of

FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)

Fact = tuple[str, str | None, str | None, str | None, int | None]


def name_facts(text: str) -> list[Fact] | None:
    """The facts of a text; None if it does not parse."""
    _, tree = parse_status_of(text)
    if tree is None:
        return None
    found: dict[Fact, None] = {("bind", None, None, name, None): None for name in bound_names(tree)}
    for node in ast.walk(tree):
        if isinstance(node, ast.ImportFrom):
            for alias in node.names:
                found["from", alias.asname or alias.name, node.module, alias.name, node.level] = None
    for name, function in definitions(tree):
        found["def", None, None, name, None] = None
        for statement in function.body:
            for node in ast.walk(statement):
                if isinstance(node, ast.Call):
                    callee = node.func
                    if isinstance(callee, ast.Name):
                        found["call", name, None, callee.id, None] = None
                    elif isinstance(callee, ast.Attribute) and isinstance(callee.value, ast.Name):
                        found["call", name, callee.value.id, callee.attr, None] = None
    return list(found)


def definitions(tree: ast.Module) -> Iterator[tuple[str, ast.FunctionDef | ast.AsyncFunctionDef]]:
    """The functions of a file and the methods of its classes, by name."""
    for node in tree.body:
        if isinstance(node, FUNCTIONS):
            yield node.name, node
        elif isinstance(node, ast.ClassDef):
            for member in node.body:
                if isinstance(member, FUNCTIONS):
                    yield f"{node.name}.{member.name}", member


def bound_names(tree: ast.Module) -> set[str]:
    """Names that a file binds outside functions and classes; ``*`` stands for a
    star import.  An annotation without a value binds nothing, and the variables
    of a comprehension are its own."""
    names: set[str] = set()
    todo: list[ast.AST] = [tree]
    while todo:
        node = todo.pop()
        if isinstance(node, (*FUNCTIONS, ast.ClassDef)):
            names.add(node.name)
            continue
        if isinstance(node, ast.Lambda) or isinstance(node, ast.AnnAssign) and node.value is None:
            continue
        if isinstance(node, ast.Import):
            names.update(a.asname or a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom):
            names.update(a.asname or a.name for a in node.names)
        elif isinstance(node, ast.Name) and isinstance(node.ctx, ast.Store):
            names.add(node.id)
        elif isinstance(node, (ast.ExceptHandler, ast.MatchAs, ast.MatchStar)) and node.name:
            names.add(node.name)
        elif isinstance(node, ast.MatchMapping) and node.rest:
            names.add(node.rest)
        elif isinstance(node, ast.comprehension):
            todo.extend([node.iter, *node.ifs])
            continue
        todo.extend(ast.iter_child_nodes(node))
    return names

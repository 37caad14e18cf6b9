"""Column expressions. Every function takes and returns a ``Column`` and uses
Spark built-ins only, so it stays inside whole-stage code generation and
behaves the same with ANSI mode on or off."""

"""Column expressions: pure ``Column -> Column`` rules that stay inside whole-stage codegen."""

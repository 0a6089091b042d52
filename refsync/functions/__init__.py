"""Column expressions: geometry over nested vertex arrays, role sets, organisations, text
checks and the transverse Mercator inverse. All are built-in Spark functions, so they run
in the JVM, inside whole-stage code generation where Spark allows it."""

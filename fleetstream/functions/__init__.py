"""Column expressions: decoding, parsing, time, geometry and encoding.

Every function here returns a Column built only from Spark built-ins, so it
runs inside the JVM and, where Spark allows, inside whole-stage code
generation. None of them shuffles.
"""

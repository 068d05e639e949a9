from quarry.functions.phonetic import nysiis
from quarry.plans import names


def test_nysiis_examples():
    examples = {"MACINTOSH": "MCANT", "KNUTH": "NAT", "PHILLIPSON": "FALAPSAN", "SCHOENHOEFT": "SANAFT",
                "BART": "BAD", "CASSTEVENS": "CASTAFAN", "VASQUEZ": "VASG", "CARRAWAY": "CARY"}
    assert {k: nysiis(k) for k in examples} == examples
    assert nysiis("Jon") == nysiis("John")


def test_the_first_name_that_sounds_alike_gives_the_label(spark):
    # An invented list of names: John and Jon sound alike, as do Ann and Anne.
    shares = spark.createDataFrame([(1, "John", 1.0, 99.0), (2, "Jon", 60.0, 40.0), (4, "Ann", 90.0, 10.0), (3, "Anne", 50.0, 50.0), (5, "--", 0.0, 100.0)],
                                   "name_id long, name string, perc_female double, perc_male double")
    titles = spark.createDataFrame([(2008, " JON Doe"), (2008, "John"), (2008, "Ann Lee"), (2008, "Zyx Wu"), (2008, "?? Po"), (2009, "Anne B"), (2009, None), (2009, " ")],
                                   "year int, author string")
    got = sorted(map(tuple, names.count_labels(titles, shares).collect()))
    assert got == [(2008, "both", 1), (2008, "male", 2), (2008, "unknown", 2), (2009, "both", 1)]


def test_every_author_is_counted_once(spark, odd):
    out = names.name_label_trend(spark, odd)
    titles = spark.read.parquet(f"{odd}/yearly_title.parquet").where("trim(author) <> ''")
    assert out.groupBy().sum("names").first()[0] == titles.count()

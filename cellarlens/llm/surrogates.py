"""Personal data replaced by surrogates, in Spark SQL alone.

Detected entities get keyed stand-ins of the same kind: a card number becomes another
valid card number with the same grouping, a Greek surname a Greek surname.  The same
entity gets the same surrogate in every document and format, so references stay intact;
two entities never share one, and no surrogate is an entity of the corpus itself.
Without the key, surrogates can't be traced back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cellarlens.session import materialize

# Unicode noncharacters, which texts may not contain, mark entities while texts are taken apart
_MARK, _FIELD = "\ufdd0", "\ufdd1"

# A word of a name: an initial, or a capitalised word, perhaps with a hyphen or as in O'Brien
_LETTER_RUN = r"[\p{L}\p{M}]++"
_NAME = rf"\p{{Lu}}(?:\.|(?:{_LETTER_RUN}|['’]\p{{Lu}}{_LETTER_RUN})(?:['’]\p{{Lu}}{_LETTER_RUN}|-{_LETTER_RUN})*+)"
_PARTICLES = r"(?:(?:von|van|vom|zu|zum|zur|der|den|de|del|della|di|da|dos|du|la|le|los|y) |[dl]['’]){0,3}+"
# All words of a name; the limit only bounds the search, no name has so many
_FULL_NAME = rf"{_PARTICLES}{_NAME}(?: ?{_PARTICLES}{_NAME}){{0,30}}+"
# Words before a value that make it a secret, and forms of address by gender
_SECRET_NAMES = "password|passwd|passphrase|token|secret|api[_-]?key|access[_-]?key"
_MALE, _FEMALE, _EITHER = "Mr|Mister|Herrn?|Monsieur|Señor|г-н|господин|κύριος", \
    "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|госпожа|κυρία", "Dr|Prof"

# Kinds of entity in the order in which they are tried, each with what it looks like.
# A kind's pattern is one group; text before it that must be there is matched apart.
_CONTEXT = rf"((?i:{_SECRET_NAMES})[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?+)"
# A quoted secret goes up to its closing quote, others up to white space.  Four letters or
# digits must be in it: a row of asterisks is no secret.
_QUOTED = "|".join(rf"(?<={q})(?=[^{q}\n]{{6}})(?=(?:[^{q}\n\p{{L}}\p{{N}}]*+[\p{{L}}\p{{N}}]){{4}})"
                   rf"(?:[^{q}\\\n]++|\\.)++(?={q})" for q in "\"'")
_UNQUOTED = r"(?=(?:[^\s\p{L}\p{N}]*+[\p{L}\p{N}]){4})(?:(?<![\"'])\S{6,}+|(?<=[\"'])[^\s\"']{6,}+)"
# National numbers as written in French, in German and British English, and in Spanish
_NATIONAL = (r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})"
             r"|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3} ?[ /-] ?)(?:\d{5,8}|\d{3,5}[ -]\d{2,4}(?:[ -]\d{2,4})?)"
             r"|[6-9]\d\d(?: \d\d){3}|[89]\d \d{3} \d\d \d\d")
# What a phone number may begin with besides itself: a country code, or 0 within the country
_DIALLED_FIRST = (r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ ./-]*(?:\(0\))?"
                  r"|\(?0)")
_KINDS = {
    "secret": f"{_QUOTED}|{_UNQUOTED}",
    "email": r"(?<![\w.+-])[\w.+-]++@(?:[\w-]+\.)+[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "tax": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-])"
             rf"|(?<![\w+/.-])(?:{_NATIONAL})(?![\w-])"
             r"|(?<!\w)(?:\+\d(?:[ ./-]?\d){7,13}|(?:\+|00)[1-9]\d{0,2} ?(?:\(0\)|[ /-])(?:[ ./-]?\d){7,12})(?!\w)",
}
# In order of preference: where a document gives one name several titles, a clear one tells more.
_TITLED = [("given_female", _FEMALE), ("given_male", _MALE), ("given_open", _EITHER)]
# "word" is a capitalised word that may be a name found elsewhere in its document
_FIELDS = [*_KINDS, *(kind for kind, _ in _TITLED), "surname", "word"]

# Given names by script and gender; surnames are put together from syllables
_GIVEN = {
    "latin": {"male": "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Karl Leo Martin Noah Oscar Paul Simon",
              "female": "Ada Berta Clara Diana Emma Flora Greta Hanna Iris Julia Klara Laura Maria Nora Olga Sofia"},
    "cyrillic": {"male": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Марк Олег Павел Роман Семён Фёдор Юрий",
                 "female": "Алла Вера Галина Дарья Елена Жанна Зоя Инна Клара Лидия Мария Нина Ольга Рита Софья Юлия"},
    "greek": {"male": "Άρης Βίκτωρ Γιάννης Δήμος Ηλίας Θάνος Ιάσων Κώστας Λουκάς Μάνος Νίκος Πέτρος Σπύρος Στέφανος Τάσος Φίλιππος",
              "female": "Άννα Βέρα Γωγώ Δάφνη Ελένη Ζωή Ηρώ Θάλεια Ιωάννα Κλειώ Λένα Μαρία Νίκη Ρέα Σοφία Φανή"},
}
_SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va wen lor tam",
              "cyrillic": "ба де фи го ка ле ми но па ре си то ва вен лор там",
              "greek": "βα δε φι γο κα λε μι νο πα ρε σι το θα νεν λορ ταμ"}
_LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
            "greek": "αβγδεζηθικλμνξοπρστυφχψω"}


def _pattern() -> tuple[str, str]:
    """One expression for all kinds, and the replacement that sets found entities apart.

    A match becomes what precedes the entity, then a marked block with one field per kind,
    all but one of them empty.  Names are whole here, in the field of their given names.
    """
    branches, groups, before = [f"{_CONTEXT}({_KINDS['secret']})"], {"secret": 2}, [1]
    count = 2
    for kind, form in _KINDS.items():
        if kind != "secret":
            branches.append(f"({form})")
            count += 1
            groups[kind] = count
    for kind, titles in _TITLED:
        branches.append(rf"((?<![\p{{L}}\p{{N}}])(?:{titles})\.? (?:(?:{_MALE}|{_FEMALE}|{_EITHER})\.? ){{0,3}}+)({_FULL_NAME})")
        before.append(count + 1)
        groups[kind] = count + 2
        count += 2
    context = "".join(f"${n}" for n in before)
    return "|".join(branches), context + _block({kind: f"${group}" for kind, group in groups.items()})


def _block(values: dict[str, str]) -> str:
    """A marked block with ``values`` in the fields of their kinds."""
    return _MARK + _FIELD.join(values.get(kind, "") for kind in _FIELDS) + _MARK


_PATTERN, _APART = _pattern()
_HINT = f"[@0-9=:]|{_MALE}|{_FEMALE}|{_EITHER}"  # no entity without one of these
_NAMED = "|".join(_MARK + _FIELD * _FIELDS.index(kind) + rf"\p{{L}}" for kind, _ in _TITLED)


def _words_apart(text: Column) -> Column:
    """``text``, in which names are marked, with a block for each word of them and each capitalised word elsewhere."""
    def apart(part: Column, at: Column) -> Column:
        word = F.regexp_replace(part, rf"(?<![\p{{L}}\p{{M}}\p{{N}}])({_NAME})", _block({"word": "$1"}))
        result = F.when(at % 2 == 0, word)
        for kind, _ in _TITLED:
            name = F.replace(part, F.lit(_FIELD), F.lit(""))
            given = F.regexp_replace(name, rf"({_NAME})(?=.*\p{{Lu}})", _block({kind: "$1"}))
            # the last word is the only one outside a block
            whole = F.regexp_replace(given, rf"(?<![{_FIELD}\p{{L}}\p{{M}}])({_NAME})(?!.*\p{{Lu}})", _block({"surname": "$1"}))
            result = result.when(part.rlike("^" + _FIELD * _FIELDS.index(kind) + r"\p{L}"), whole)
        return result.otherwise(F.concat(F.lit(_MARK), part, F.lit(_MARK)))
    return F.array_join(F.transform(F.split(text, _MARK), apart), "")


def _marked(text: Column) -> Column:
    """``text`` with every entity in a marked block that tells its kind by the field it stands in."""
    clean = F.translate(text, _MARK + _FIELD, "")
    return F.when(text.rlike(_HINT), F.regexp_replace(clean, _PATTERN, _APART)).otherwise(clean)


def _with_bare_names(mentions: DataFrame) -> DataFrame:
    """``mentions`` whose words have the kind of the same name in their document, or null if there is none.

    A given name after a title for either gender has the gender that the document tells elsewhere.
    A word may have an s more than the name, as genitives do; ``ending`` holds it.
    """
    is_name = (F.col("kind") == "surname") | F.col("kind").startswith("given")
    stem = F.when(is_name | (F.col("kind") == "word"), F.regexp_replace("canonical", "s$", ""))
    same = Window.partitionBy("_row", "stem", F.when(F.col("stem").isNull(), F.col("at")))
    names = F.collect_set(F.when(is_name, F.struct("canonical", "kind"))).over(same)
    found = F.expr("""coalesce(
        array_min(filter(names, x -> x.canonical = canonical)), array_min(filter(names, x -> x.canonical || 's' = canonical)))""")
    bare, is_open = F.col("kind") == "word", F.col("kind") == "given_open"
    told = F.expr("array_min(filter(names, x -> x.canonical = canonical)).kind")  # the kinds' order is that of _TITLED
    return (mentions.withColumn("stem", stem).withColumn("names", names).withColumn("name", found)
            .select("_row", "at", "mention", F.when(bare, F.col("name.kind")).when(is_open, told).otherwise(F.col("kind")).alias("kind"),
                    # words that are no names get a value of their own, so that a join spreads them
                    F.when(~bare, F.col("canonical")).otherwise(F.coalesce("name.canonical", F.concat_ws(" ", "_row", "at")))
                    .alias("canonical"),
                    F.when(bare & (F.col("name.canonical") != F.col("canonical")), F.right("mention", F.lit(1)))
                    .otherwise("").alias("ending")))


_PLAIN = r"regexp_replace(mention, '[^\\p{L}\\p{N}]', '')"


def _canonical() -> Column:
    """What all spellings of an entity have in common: lower case; for codes, no separators;
    for phone numbers, the digits after the country code or the 0 that stands for it."""
    code = F.regexp_replace("mention", r"[^\p{L}\p{N}]", "")
    code = F.when(F.col("kind") == "phone", F.regexp_replace(F.regexp_replace("mention", _DIALLED_FIRST, ""), r"\D", "")) \
        .otherwise(code)
    spelled = F.col("kind").isin("email", "ip", "surname", "word") | F.col("kind").startswith("given")
    return F.lower(F.when(spelled, F.trim("mention")).otherwise(code))


def _by_script(values: dict[str, str], value: str = "canonical") -> str:
    """SQL for the entry of ``values`` for the script of an entity."""
    return (f"case when {value} rlike '\\\\p{{IsCyrillic}}' then '{values['cyrillic']}' "
            f"when {value} rlike '\\\\p{{IsGreek}}' then '{values['greek']}' else '{values['latin']}' end")


def _pick(words: str, at: str) -> str:
    """SQL for one word of a spaced list, chosen by number ``at`` of the entity's digest."""
    return f"element_at(split({words}, ' '), {_number(at)} % 16 + 1)"


def _number(at: str) -> str:
    """SQL for number ``at``, 0 to 255, of the entity's digest."""
    return f"cast(conv(substr(digest, ({at}) * 2 % 126 + 1, 2), 16, 10) as int)"


_DIGIT = f"cast({_number('i')} % 10 as string)"
_LETTER = f"""case when kind = 'secret' and canonical rlike '^[0-9a-f]+$' then substr('abcdef', {_number('i')} % 6 + 1, 1)
    else substr(letters, {_number('i')} % length(letters) + 1, 1) end"""
# Every digit and letter exchanged; what tells the kind of a number stays: the network of a
# card, the country of an account.  Tax numbers start with 9, which none does.
_EXCHANGED = f"""array_join(transform(split(source, ''), (c, i) -> case
    when kind = 'card' and i = 0 or kind = 'iban' and i < 2 then c
    when kind = 'tax' and i = 0 then '9'
    when c rlike '[0-9]' then {_DIGIT} when c rlike '\\\\p{{L}}' then {_LETTER} else c end), '')"""
# Luhn check digit: from the right, every other digit counts double, less 9 if over 9
_CARD = """concat(left(code, length(code) - 1), cast((10 - aggregate(
    transform(split(left(code, length(code) - 1), ''), (c, i) -> case when (length(code) - i) % 2 = 0
        then cast(c as int) * 2 - if(c >= '5', 9, 0) else cast(c as int) end), 0, (a, b) -> a + b) % 10) % 10 as string))"""
# Account check digits: 98 less the remainder by 97 of the account, the country and 00, letters as 10 to 35
_IBAN = """concat(left(code, 2), lpad(cast(98 - aggregate(split(concat(substr(code, 5), left(code, 2), '00'), ''), 0,
    (a, c) -> case when c rlike '[0-9]' then (a * 10 + cast(c as int)) % 97
        else (a * 100 + ascii(c) - 87) % 97 end) as string), 2, '0'), substr(code, 5))"""


def _candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """``entities`` with the surrogate that ``key`` gives each at this attempt.

    Later attempts also make names and addresses longer, so that they never run out, and
    take network addresses from outside the reserved range.
    """
    syllables = _by_script(_SYLLABLES)
    more = "".join(f" || {_pick(syllables, str(i + 4))}" for i in range(attempt))
    names = {who: _by_script({script: lists[who] for script, lists in _GIVEN.items()}) for who in ("male", "female")}
    given = " ".join(f"when kind = 'given_{who}' then {_pick(names[listed], '0')}{more}"
                     for who, listed in (("male", "male"), ("female", "female"), ("open", "female")))
    number, first = [_number(str(i)) for i in range(4)], 240 if attempt < 4 else 1
    return (entities
            .withColumn("digest", F.sha2(F.concat_ws("\1", F.lit(key), "kind", "canonical", F.lit(attempt)), 512))
            .withColumn("letters", F.expr(_by_script(_LETTERS)))
            .withColumn("source", F.when(F.col("kind") == "email", F.substring_index("canonical", "@", 1))
                        .otherwise(F.col("canonical")))
            .withColumn("code", F.expr(_EXCHANGED))
            .withColumn("surrogate", F.lower(F.expr(f"""case
                {given}
                when kind = 'surname' then {_pick(syllables, '1')} || {_pick(syllables, '2')} || {_pick(syllables, '3')}{more}
                when kind = 'email' then code{more} || '@example.' || if(canonical rlike '[.](net|org)$', right(canonical, 3), 'com')
                when kind = 'ip' then concat_ws('.', {first} + {number[0]} % {15 if attempt < 4 else 223}, {number[1]}, {number[2]}, {number[3]})
                when kind = 'card' then {_CARD} when kind = 'iban' then {_IBAN} else code end""")))
            .select("kind", "canonical", "surrogate"))


def assign_surrogates(entities: DataFrame, key: str, max_attempts: int = 60) -> DataFrame:
    """``kind``, ``canonical`` and ``surrogate`` of each distinct entity.

    A surrogate that another entity has or that is an entity itself is tried again with
    the next attempt's digest, until all differ; nearly always the first attempt does.
    No two names share one, given names and surnames alike.  A given name whose gender no
    title in its document tells is the person of that name elsewhere, if there is one.
    """
    def space(kind: str) -> Column:
        return F.when((F.col(kind) == "surname") | F.col(kind).startswith("given"), "name").otherwise(F.col(kind))

    clear = F.min(F.when(F.col("kind").isin("given_female", "given_male"), F.col("kind"))).over(Window.partitionBy("canonical"))
    entities = materialize(entities.select("kind", "canonical").distinct().withColumn(
        "known_as", F.when(F.col("kind") == "given_open", F.coalesce(clear, "kind")).otherwise(F.col("kind"))), "entities")
    pending = entities.select(F.col("known_as").alias("kind"), "canonical").distinct()
    taken = entities.select(space("kind").alias("space"), F.col("canonical").alias("surrogate")).distinct()
    done = None
    for attempt in range(max_attempts):
        first = Window.partitionBy("space", "surrogate").orderBy("canonical", "kind")
        found = materialize(_candidates(pending, key, attempt).withColumn("space", space("kind"))
                            .join(taken, ["space", "surrogate"], "left_anti")
                            .withColumn("n", F.row_number().over(first)).where("n = 1")
                            .select("kind", "canonical", "surrogate", "space"), "surrogates")
        done = found if done is None else done.unionByName(found)
        pending = pending.join(found, ["kind", "canonical"], "left_anti")
        if pending.isEmpty():
            return (entities.join(done.select(F.col("kind").alias("known_as"), "canonical", "surrogate"), ["known_as", "canonical"])
                    .select("kind", "canonical", "surrogate"))
        taken = taken.unionByName(found.select("space", "surrogate"))
    raise ValueError(f"{max_attempts} attempts left entities without a surrogate of their own")


# A surrogate in the form of the mention: its country code, separators and capitals
_CODE = f"if(kind = 'phone', left({_PLAIN}, length({_PLAIN}) - length(canonical)), '') || surrogate"
_RENDERED = f"""case
    when kind in ('ip', 'email') then surrogate
    when mention like '_.' then upper(left(surrogate, 1)) || '.'
    when kind = 'surname' or kind like 'given%' then if(upper(mention) = mention, upper(surrogate), initcap(surrogate)) || ending
    else transform(array({_CODE}), code -> aggregate(split(mention, ''), named_struct('out', '', 'at', 1),
        (done, c) -> if(c rlike '[\\\\p{{L}}\\\\p{{N}}]', named_struct(
            'out', done.out || if(c rlike '\\\\p{{Lu}}', upper(substr(code, done.at, 1)), substr(code, done.at, 1)),
            'at', done.at + 1), named_struct('out', done.out || c, 'at', done.at)), done -> done.out))[0] end"""


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced, and ``n_entities``, how many there were.

    Detects e-mail and IP addresses, phone, card, account and tax numbers, secrets given
    as name and value, and names after a form of address, with all other places where the
    document has a word of such a name.  Other text stays as it is; a
    null text stays null, with no entities.  Rows and their other columns are kept,
    repeated rows included, whatever the columns' names; an existing column ``n_entities``
    is replaced.
    """
    kept = [name for name in docs.columns if name.lower() not in ("text", "n_entities")]
    # Kept columns get numbers for names, so that theirs can't clash with those used here
    rows = docs.select(*[F.col(f"`{name}`").alias(f"kept_{i}") for i, name in enumerate(kept)],
                       _marked(F.col("text").cast("string")).alias("text"), F.monotonically_increasing_id().alias("_row"))
    marked = materialize(rows, "marked")
    marked = marked.withColumn("text", F.when(F.col("text").rlike(_NAMED), _words_apart(F.col("text"))).otherwise(F.col("text")))
    found = F.col("text").contains(_MARK)
    mentions = (marked.where(found).select("_row", F.posexplode(F.split("text", _MARK)).alias("at", "block"))
                .where("at % 2 = 1").withColumn("fields", F.split("block", _FIELD)))
    kind = F.element_at(F.lit(_FIELDS), F.array_position(F.transform("fields", lambda x: x != ""), True).cast("int"))
    mentions = (mentions.select("_row", "at", kind.alias("kind"), F.array_join("fields", "").alias("mention"))
                .withColumn("canonical", _canonical()))
    mentions = _with_bare_names(mentions)
    assigned = assign_surrogates(mentions.where("kind is not null"), key)
    value = F.when(F.col("surrogate").isNull(), F.col("mention")).otherwise(F.expr(_RENDERED))
    replaced = (mentions.join(assigned, ["kind", "canonical"], "left")
                .select("_row", "kind", F.struct("at", value.alias("value")).alias("item"))
                .groupBy("_row").agg(F.sort_array(F.collect_list("item")).alias("_items"), F.count("kind").alias("_n")))
    whole = F.expr(f"""array_join(transform(split(text, '{_MARK}'),
        (part, i) -> if(i % 2 = 1, _items[cast((i - 1) / 2 as int)].value, part)), '')""")
    changed = (marked.where(found).join(replaced, "_row")
               .withColumns({"text": whole, "n_entities": F.col("_n").cast("int")}))
    untouched = marked.where(F.coalesce(~found, F.lit(True))).withColumn("n_entities", F.lit(0))
    names = {name: f"kept_{i}" for i, name in enumerate(kept)}
    result = [F.col(names.get(name, "text")).alias(name) for name in docs.columns if name.lower() != "n_entities"]
    return changed.select(*result, "n_entities").unionByName(untouched.select(*result, "n_entities"))

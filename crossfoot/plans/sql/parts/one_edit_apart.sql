-- Whether the texts one and two are equal or one edit apart, counting code points and not bytes.
(one = two OR list_bool_or([
    one[:place - 1] = two[:place - 1]
        AND (one[place + 1:] IN (two[place + 1:], two[place:]) OR one[place:] = two[place + 1:])
    FOR place IN range(1, greatest(length(one), length(two)) + 1)]))

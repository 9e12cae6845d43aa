SELECT uid, sn, split FROM reg
